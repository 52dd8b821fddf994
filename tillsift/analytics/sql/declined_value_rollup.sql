WITH once_per_group AS (
    SELECT grouping(regiao, uf, forma_pagamento) AS rolled_up, regiao, uf, forma_pagamento, id_pedido,
           count(*) AS copies, max(valor_total_pedido) AS total
    FROM (SELECT *, uf AS total_uf FROM report LEFT JOIN estados USING (uf))
    GROUP BY id_pedido, total_uf, data_pedido, ROLLUP (regiao, uf, forma_pagamento)
)
SELECT CASE rolled_up WHEN 0 THEN 'method' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'all' END AS grain,
       regiao, uf, forma_pagamento, sum(copies)::BIGINT AS report_rows, count(DISTINCT id_pedido) AS order_count,
       coalesce(sum(total) FILTER (isfinite(total)), 0) AS declined_value
FROM once_per_group
GROUP BY ALL
