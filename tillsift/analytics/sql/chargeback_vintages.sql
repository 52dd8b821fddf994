WITH paid AS (
    SELECT id_pedido, processed_at, date_trunc('month', processed_at)::DATE AS paid_month, forma_pagamento
    FROM payments WHERE status AND id_pedido IS NOT NULL AND processed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_pedido ORDER BY processed_at, forma_pagamento NULLS FIRST) = 1
), ages AS (
    SELECT paid_month, forma_pagamento,
           date_diff('month', paid_month, (SELECT min(opened_at) FROM notices AS n
                                           WHERE n.id_pedido = paid.id_pedido AND opened_at >= processed_at)) AS age
    FROM paid
), points AS (
    SELECT paid_month, forma_pagamento, age::INTEGER AS months_since FROM ages WHERE age IS NOT NULL
    UNION SELECT paid_month, forma_pagamento, 0 FROM ages
)
SELECT p.*, count(*) AS cohort_size, count(*) FILTER (age = months_since) AS hit_orders,
       count(*) FILTER (age <= months_since) AS hit_to_date, hit_to_date / cohort_size AS chargeback_rate
FROM points AS p
JOIN ages AS a ON a.paid_month = p.paid_month AND a.forma_pagamento IS NOT DISTINCT FROM p.forma_pagamento
GROUP BY 1, 2, 3
