WITH priced AS (
    SELECT id_pedido, produto, valor_unitario FROM pedidos WHERE isfinite(valor_unitario) AND valor_unitario > 0
), medians AS (
    SELECT produto, list_sort(list(valor_unitario))[(count(*) + 1) // 2] AS median_price FROM priced GROUP BY produto
)
SELECT *, CASE WHEN valor_unitario > median_price THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN medians USING (produto)
WHERE valor_unitario > 4 * median_price OR valor_unitario < median_price / 4
