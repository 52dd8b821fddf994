SELECT produto, count(*) AS line_count
FROM lines JOIN outcomes USING (id_pedido)
WHERE declined AND produto IS NOT NULL
GROUP BY produto
