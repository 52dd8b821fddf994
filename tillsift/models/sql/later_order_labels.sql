-- A label is null for an order that the classifier does not apply to.
SELECT id_pedido, bool_or(fraude) AS fraud, bool_or(NOT status) FILTER (NOT fraude) AS false_decline,
       bool_or(paid) FILTER (legit_decline) AS recovery
FROM orders_by_id JOIN payments USING (id_pedido)
WHERE created_at >= DATE '2025-07-01'
GROUP BY id_pedido
