SELECT id_pedido, uf, forma_pagamento, valor_total_pedido, data_pedido
FROM (SELECT id_pedido, uf, created_at AS data_pedido, sum(valor_unitario * quantidade) AS valor_total_pedido
      FROM csv_records WHERE fault IS NULL GROUP BY ALL)
JOIN json_records USING (id_pedido)
WHERE year(data_pedido) = 2025 AND NOT status AND NOT fraude
