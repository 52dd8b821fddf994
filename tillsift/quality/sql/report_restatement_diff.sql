WITH earlier AS (
    SELECT id_pedido, uf, forma_pagamento, data_pedido, count(*) AS copies, max(total) AS total
    FROM (SELECT id_pedido, uf, created_at AS data_pedido, sum(amount) AS total
          FROM lines WHERE data_arquivo <= DATE '2025-12-31' AND year(created_at) = 2025 GROUP BY ALL)
    JOIN payments USING (id_pedido)
    WHERE legit_decline AND data_arquivo <= DATE '2025-12-31'
    GROUP BY ALL
), later AS (
    SELECT id_pedido, uf, forma_pagamento, data_pedido, count(*) AS copies, max(valor_total_pedido) AS total
    FROM report GROUP BY ALL
)
SELECT l.id_pedido, l.uf, l.forma_pagamento, l.data_pedido, coalesce(e.copies, 0) AS rows_before,
       l.copies AS rows_after, e.total AS total_before, l.total AS total_after
FROM later AS l
LEFT JOIN earlier AS e
       ON e.id_pedido = l.id_pedido AND e.data_pedido = l.data_pedido AND e.uf IS NOT DISTINCT FROM l.uf
      AND e.forma_pagamento IS NOT DISTINCT FROM l.forma_pagamento
WHERE rows_before <> rows_after OR (e.total IS NULL) <> (l.total IS NULL)
   OR (e.total <> l.total AND abs(e.total - l.total) > 0.005)
