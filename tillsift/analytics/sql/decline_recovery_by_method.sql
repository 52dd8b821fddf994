WITH first_declines AS (
    SELECT id_pedido, forma_pagamento, processed_at
    FROM payments
    WHERE legit_decline AND id_pedido IS NOT NULL AND processed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_pedido ORDER BY processed_at, forma_pagamento NULLS FIRST) = 1
), waits AS (
    SELECT forma_pagamento,
           (epoch_us((SELECT min(p.processed_at) FROM payments AS p
                      WHERE p.id_pedido = d.id_pedido AND p.status AND p.processed_at > d.processed_at))
            - epoch_us(processed_at)) / 1e6 AS waited
    FROM first_declines AS d
)
SELECT forma_pagamento, count(*) AS order_count, count(waited) AS recovered,
       count(*) FILTER (waited <= 3600) AS recovered_1h, count(*) FILTER (waited <= 86400) AS recovered_24h,
       median(waited) AS median_wait
FROM waits
GROUP BY forma_pagamento
