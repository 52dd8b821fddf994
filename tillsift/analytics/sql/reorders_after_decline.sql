WITH with_baskets AS (
    SELECT * FROM customer_orders
    JOIN (SELECT id_pedido, list_sort(list(DISTINCT produto)) AS basket
          FROM lines WHERE produto IS NOT NULL GROUP BY id_pedido) USING (id_pedido)
)
SELECT lost.id_pedido, lost.id_cliente, again.id_pedido AS reorder_id,
       date_diff('second', lost.created_at, again.created_at) AS seconds_later, again.paid AS reorder_paid
FROM with_baskets AS lost JOIN with_baskets AS again USING (id_cliente, basket)
WHERE lost.declined AND NOT lost.paid AND seconds_later BETWEEN 1 AND 48 * 3600
QUALIFY row_number() OVER (PARTITION BY lost.id_pedido ORDER BY again.created_at, again.id_pedido) = 1
