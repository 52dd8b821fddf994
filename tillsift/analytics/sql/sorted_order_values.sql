SELECT uf, list_sort(list(total)) AS order_values
FROM (SELECT uf, sum(amount) AS total FROM lines WHERE id_pedido IS NOT NULL GROUP BY id_pedido, uf, data_criacao)
WHERE isfinite(total)
GROUP BY uf
