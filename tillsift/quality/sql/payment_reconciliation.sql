WITH approved AS (
    SELECT id_pedido, sum(valor_pagamento) FILTER (isfinite(valor_pagamento)) AS money, count(*) AS approvals
    FROM (SELECT DISTINCT id_pedido, forma_pagamento, valor_pagamento, data_processamento FROM payments WHERE status)
    GROUP BY id_pedido
)
SELECT id_pedido, order_value, coalesce(money, 0) AS paid_value, coalesce(approved.approvals, 0) AS approvals,
       CASE WHEN order_value IS NULL THEN 'no_order'
            WHEN approved.approvals IS NULL THEN 'unpaid'
            WHEN abs(paid_value - order_value) <= 0.005 THEN 'matched'
            WHEN paid_value < order_value THEN 'underpaid'
            ELSE 'overpaid' END AS verdict
FROM (SELECT id_pedido FROM orders_by_id UNION SELECT id_pedido FROM outcomes)
LEFT JOIN orders_by_id USING (id_pedido)
LEFT JOIN approved USING (id_pedido)
