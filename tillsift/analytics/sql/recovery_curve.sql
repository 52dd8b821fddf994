WITH first_declines AS (
    SELECT id_pedido, forma_pagamento, processed_at
    FROM payments
    WHERE legit_decline AND id_pedido IS NOT NULL AND processed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_pedido ORDER BY processed_at, forma_pagamento NULLS FIRST) = 1
), settled AS (
    SELECT *, (SELECT min(p.processed_at) FROM payments AS p
               WHERE p.id_pedido = d.id_pedido AND p.status AND p.processed_at > d.processed_at) AS paid_at,
           (SELECT (max(data_arquivo) + 1)::TIMESTAMP FROM payments) AS known_until
    FROM first_declines AS d
), cases AS (
    SELECT *, ceil((epoch_us(coalesce(paid_at, known_until)) - epoch_us(processed_at)) / 3.6e9)::BIGINT AS hours
    FROM settled
), steps AS (
    SELECT forma_pagamento, hours,
           (SELECT count(*) FROM cases AS c
            WHERE c.forma_pagamento IS NOT DISTINCT FROM paid.forma_pagamento
              AND c.hours >= paid.hours) AS at_risk,
           recovered
    FROM (SELECT forma_pagamento, hours, count(*) AS recovered
          FROM cases WHERE paid_at IS NOT NULL GROUP BY ALL) AS paid
)
SELECT *, 1 - product(1 - recovered / at_risk) OVER (PARTITION BY forma_pagamento ORDER BY hours)
              AS recovered_share
FROM steps
