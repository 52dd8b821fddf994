SELECT id_pedido, count(*) AS payment_count, count(*) FILTER (status) AS approved_count,
       (SELECT min(l.id_pedido) FROM pedidos AS l
        WHERE translate(l.id_pedido, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -', 'abcdefghijklmnopqrstuvwxyz')
              = translate(p.id_pedido, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -', 'abcdefghijklmnopqrstuvwxyz')) AS likely_order
FROM payments AS p ANTI JOIN pedidos USING (id_pedido)
WHERE id_pedido IS NOT NULL
GROUP BY id_pedido
