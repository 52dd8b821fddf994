SELECT id_pedido, fraude FROM payments
