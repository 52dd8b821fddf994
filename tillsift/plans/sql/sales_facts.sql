SELECT id_pedido, id_cliente, produto, uf, created_at::DATE AS order_day, regiao, count(*) AS line_count,
       sum(finite_amount) AS ordered_value, CASE WHEN paid THEN 'paid' WHEN declined THEN 'lost' ELSE 'other' END AS outcome
FROM lines LEFT JOIN estados USING (uf) LEFT JOIN outcomes USING (id_pedido)
GROUP BY ALL
