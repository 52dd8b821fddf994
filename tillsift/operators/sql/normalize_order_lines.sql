SELECT id_pedido, uf, created_at AS data_pedido, amount AS valor_item FROM lines
