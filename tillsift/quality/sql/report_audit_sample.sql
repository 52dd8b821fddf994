SELECT uf, (row_number() OVER (PARTITION BY uf ORDER BY sha256(id_pedido)))::INTEGER AS place, id_pedido,
       count(*) AS report_rows, count(*) OVER (PARTITION BY uf) AS state_orders
FROM report
GROUP BY uf, id_pedido
QUALIFY place <= 20
