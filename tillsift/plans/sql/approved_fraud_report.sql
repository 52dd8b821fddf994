SELECT id_pedido, uf, forma_pagamento, valor_total_pedido, data_pedido, valor_pagamento, score
FROM totals JOIN payments USING (id_pedido)
WHERE order_year = 2025 AND status AND fraude
