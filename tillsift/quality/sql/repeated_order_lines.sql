SELECT id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente, count(*) AS copies,
       count(DISTINCT data_arquivo) AS delivery_days, min(data_arquivo) AS first_delivery,
       max(data_arquivo) AS last_delivery, (count(*) - 1) * valor_unitario * quantidade AS excess_value
FROM pedidos
GROUP BY id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente
HAVING count(*) > 1
