WITH delays AS (
    SELECT forma_pagamento, status, list_sort(list((epoch_us(processed_at) - epoch_us(created_at)) / 1e6)) AS rising,
           count(*) AS payment_count, count(*) FILTER (processed_at < created_at) AS early_count
    FROM payments JOIN orders_by_id USING (id_pedido)
    WHERE processed_at IS NOT NULL AND created_at IS NOT NULL
    GROUP BY forma_pagamento, status
)
SELECT forma_pagamento, status, payment_count, early_count, rising[(payment_count * 50 + 99) // 100] AS p50,
       rising[(payment_count * 90 + 99) // 100] AS p90, rising[(payment_count * 99 + 99) // 100] AS p99,
       rising[payment_count] AS max_delay
FROM delays
