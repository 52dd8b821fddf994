SELECT coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS order_month, count(*) AS line_count,
       count(DISTINCT id_pedido) AS order_count, min(data_arquivo) AS first_delivery, max(data_arquivo) AS last_delivery
FROM lines
GROUP BY ALL
