SELECT *, sum(paid_value) OVER (PARTITION BY uf, year(order_month) ORDER BY order_month) AS paid_year_to_date
FROM (SELECT uf, date_trunc('month', created_at)::DATE AS order_month, sum(finite_amount) AS ordered_value,
             coalesce(sum(finite_amount) FILTER (paid), 0) AS paid_value,
             coalesce(sum(finite_amount) FILTER (declined AND NOT paid), 0) AS lost_value
      FROM lines LEFT JOIN outcomes USING (id_pedido)
      WHERE created_at IS NOT NULL
      GROUP BY ALL)
