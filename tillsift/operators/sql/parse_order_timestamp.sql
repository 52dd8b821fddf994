SELECT id_pedido, created_at AS data_pedido FROM lines
