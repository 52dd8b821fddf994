SELECT id_pedido, count(*) AS line_count, count(DISTINCT [uf]) AS state_count,
       count(DISTINCT [data_criacao]) AS time_count, count(DISTINCT [id_cliente]) AS customer_count,
       count(DISTINCT [uf, data_criacao]) AS total_count
FROM pedidos
WHERE id_pedido IS NOT NULL
GROUP BY id_pedido
HAVING greatest(state_count, time_count, customer_count) > 1
