WITH instants AS (
    SELECT id_pedido, processed_at, bool_or(fraude IS TRUE) AS fraud,
           processed_at > lag(processed_at) OVER (PARTITION BY id_pedido ORDER BY processed_at) + INTERVAL 5 MINUTE AS after_break
    FROM payments
    WHERE NOT status AND id_pedido IS NOT NULL AND processed_at IS NOT NULL
    GROUP BY id_pedido, processed_at
)
SELECT id_pedido, min(processed_at) AS started_at, max(processed_at) AS ended_at, count(*) AS attempts,
       bool_or(fraud) AS any_fraud
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY id_pedido ORDER BY processed_at) AS run FROM instants)
GROUP BY id_pedido, run
HAVING count(*) >= 3
