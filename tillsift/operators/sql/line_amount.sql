SELECT id_pedido, valor_unitario * quantidade AS valor_item FROM pedidos
