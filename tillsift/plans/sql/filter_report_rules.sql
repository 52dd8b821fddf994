SELECT id_pedido, uf, data_pedido, valor_total_pedido, forma_pagamento, status AS status_pagamento, fraude
FROM totals JOIN payments USING (id_pedido)
WHERE NOT status AND NOT fraude AND order_year = 2025
