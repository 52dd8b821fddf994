SELECT id_pedido, order_year FROM totals
