WITH RECURSIVE items AS (
    SELECT DISTINCT id_pedido, produto FROM lines WHERE id_pedido IS NOT NULL AND produto IS NOT NULL
), bounds AS (
    SELECT count(DISTINCT id_pedido) AS baskets, greatest(5, (baskets + 999) // 1000) AS threshold FROM items
), holders(id_pedido, products) AS (
    SELECT id_pedido, [produto] FROM items
    UNION ALL
    SELECT id_pedido, list_append(products, produto) AS grown
    FROM holders JOIN items USING (id_pedido)
    WHERE produto > products[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT threshold FROM bounds)
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS order_count,
       count(*) / (SELECT baskets FROM bounds) AS support, count(*) FILTER (declined) AS declined_orders
FROM holders LEFT JOIN outcomes USING (id_pedido)
WHERE len(products) >= 2
GROUP BY products
