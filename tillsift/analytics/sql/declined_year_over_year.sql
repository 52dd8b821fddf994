WITH monthly AS (
    SELECT uf, date_trunc('month', created_at)::DATE AS order_month, count(DISTINCT id_pedido) AS order_count,
           count(DISTINCT id_pedido) FILTER (declined) AS declined_orders, declined_orders / order_count AS declined_share
    FROM lines LEFT JOIN outcomes USING (id_pedido)
    WHERE created_at IS NOT NULL AND id_pedido IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.*, earlier.declined_share AS previous_share
FROM monthly AS m
LEFT JOIN monthly AS earlier
       ON earlier.uf IS NOT DISTINCT FROM m.uf AND earlier.order_month + INTERVAL 12 MONTH = m.order_month
