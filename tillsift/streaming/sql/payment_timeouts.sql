SELECT id_pedido, created_at, created_at + INTERVAL 72 HOUR AS deadline
FROM orders_by_id AS o
WHERE deadline <= (SELECT max(created_at) FROM lines)
  AND NOT EXISTS (SELECT 1 FROM payments AS p
                  WHERE p.id_pedido = o.id_pedido AND p.status AND p.processed_at <= o.created_at + INTERVAL 72 HOUR)
