SELECT ['state_year', 'state', 'year', 'all'][grouping(uf, order_year) + 1] AS grain, uf, order_year,
       count(*) AS line_count, count(DISTINCT id_cliente) AS customers
FROM (SELECT *, year(created_at)::INTEGER AS order_year FROM lines JOIN outcomes USING (id_pedido))
WHERE declined AND id_cliente IS NOT NULL AND created_at IS NOT NULL
GROUP BY CUBE (uf, order_year)
