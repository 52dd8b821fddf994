SELECT (row_number() OVER (ORDER BY declined_orders DESC, id_cliente))::INTEGER AS place, *
FROM (SELECT id_cliente, count(DISTINCT id_pedido) AS order_count,
             count(DISTINCT id_pedido) FILTER (declined) AS declined_orders,
             count(DISTINCT id_pedido) FILTER (declined AND NOT paid) AS lost_orders
      FROM lines LEFT JOIN outcomes USING (id_pedido)
      WHERE id_cliente IS NOT NULL
      GROUP BY id_cliente)
WHERE declined_orders > 0
QUALIFY place <= 100
