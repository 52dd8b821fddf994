SELECT id_pedido, id_cliente, created_at, order_value, count(*) AS declines, max(processed_at) AS last_decline_at
FROM orders_by_id JOIN payments USING (id_pedido)
WHERE year(created_at) = 2025 AND legit_decline AND NOT paid
GROUP BY ALL
