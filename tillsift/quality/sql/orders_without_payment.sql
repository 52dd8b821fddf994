SELECT id_pedido, id_cliente, created_at, line_count, order_value FROM orders_by_id ANTI JOIN payments USING (id_pedido)
