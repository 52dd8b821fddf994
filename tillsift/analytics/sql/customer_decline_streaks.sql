SELECT id_cliente, first(id_pedido ORDER BY created_at, id_pedido) AS first_order, count(*) AS streak_length,
       min(created_at) AS started_at, max(created_at) AS ended_at
FROM (SELECT *, row_number() OVER (PARTITION BY id_cliente ORDER BY created_at, id_pedido)
                - row_number() OVER (PARTITION BY id_cliente, declined ORDER BY created_at, id_pedido) AS island
      FROM customer_orders)
WHERE declined
GROUP BY id_cliente, island
HAVING count(*) >= 2
