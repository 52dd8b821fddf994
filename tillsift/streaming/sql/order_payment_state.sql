SELECT id_pedido,
       CASE WHEN bool_or(fraude) THEN 'fraud' WHEN bool_or(status) THEN 'paid' WHEN bool_or(NOT status) THEN 'declined'
            ELSE 'unknown' END AS order_state,
       count(*) AS payment_count, count(*) FILTER (NOT status) AS declines, min(processed_at) AS first_at,
       max(processed_at) AS last_at
FROM payments
WHERE id_pedido IS NOT NULL
GROUP BY id_pedido
