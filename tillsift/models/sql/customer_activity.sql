SELECT id_cliente, (max(max(created_at::DATE)) OVER () - max(created_at::DATE))::INTEGER AS recency_days,
       count(DISTINCT id_pedido) AS order_count, sum(finite_amount) AS spend
FROM lines
WHERE id_cliente IS NOT NULL AND id_pedido IS NOT NULL AND created_at IS NOT NULL
GROUP BY id_cliente
