SELECT uf, (row_number() OVER (PARTITION BY uf ORDER BY declined_value DESC, produto))::INTEGER AS place,
       produto, declined_value, order_count
FROM (SELECT uf, produto, round(sum(finite_amount), 2) AS declined_value, count(DISTINCT id_pedido) AS order_count
      FROM lines JOIN outcomes USING (id_pedido)
      WHERE declined AND year(created_at) = 2025 AND produto IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 10
