SELECT DISTINCT id_cliente, produto, created_at < DATE '2025-07-01' AS in_history
FROM lines
WHERE id_cliente IS NOT NULL AND produto IS NOT NULL AND created_at IS NOT NULL
