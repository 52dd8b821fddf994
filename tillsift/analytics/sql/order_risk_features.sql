WITH bad_payments AS (
    SELECT id_pedido, id_cliente, processed_at, status, fraude
    FROM payments JOIN customer_orders USING (id_pedido) WHERE NOT status OR fraude
), earlier_orders AS (
    SELECT o.id_pedido, o.id_cliente, o.created_at,
           count(*) FILTER (e.created_at >= o.created_at - INTERVAL 24 HOUR) AS orders_24h,
           count(*) FILTER (e.created_at >= o.created_at - INTERVAL 30 DAY) AS orders_30d,
           date_diff('second', max(e.created_at), o.created_at) AS seconds_since_last
    FROM customer_orders AS o
    LEFT JOIN customer_orders AS e ON e.id_cliente = o.id_cliente AND e.created_at < o.created_at
    GROUP BY 1, 2, 3
), earlier_payments AS (
    SELECT o.id_pedido, count(*) FILTER (NOT p.status) AS prior_declines, count(*) FILTER (p.fraude) AS prior_frauds
    FROM customer_orders AS o
    LEFT JOIN bad_payments AS p
           ON p.id_cliente = o.id_cliente AND p.id_pedido <> o.id_pedido AND p.processed_at < o.created_at
    GROUP BY 1
)
SELECT * FROM earlier_orders JOIN earlier_payments USING (id_pedido)
