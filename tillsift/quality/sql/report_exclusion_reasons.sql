SELECT CASE WHEN id_pedido IS NULL THEN 'no_id'
            WHEN line_count IS NULL THEN 'no_order'
            WHEN status IS NULL THEN 'status_unknown'
            WHEN status THEN 'approved'
            WHEN fraude IS NULL THEN 'fraud_unknown'
            WHEN fraude THEN 'fraud'
            WHEN created_at IS NULL THEN 'no_time'
            WHEN id_pedido NOT IN (SELECT id_pedido FROM report) THEN 'other_year'
            ELSE 'reported' END AS reason,
       forma_pagamento, count(*) AS payment_count, count(DISTINCT id_pedido) AS order_count
FROM payments LEFT JOIN orders_by_id USING (id_pedido)
GROUP BY 1, 2
