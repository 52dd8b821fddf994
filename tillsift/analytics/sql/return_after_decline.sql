SELECT CASE WHEN o.paid AND o.declined THEN 'recovered' WHEN o.paid THEN 'smooth' WHEN o.declined THEN 'lost'
            ELSE 'other' END AS outcome,
       count(*) AS order_count, count(*) FILTER (later.created_at <= o.created_at + INTERVAL 90 DAY) AS followed_count,
       followed_count / order_count AS return_rate
FROM customer_orders AS o
ASOF LEFT JOIN customer_orders AS later ON o.id_cliente = later.id_cliente AND o.created_at < later.created_at
WHERE o.created_at + INTERVAL 90 DAY <= (SELECT max(created_at) FROM customer_orders)
GROUP BY 1
