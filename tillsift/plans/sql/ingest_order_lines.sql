SELECT arquivo, linha, fault, id_pedido, produto, valor_unitario, quantidade, created_at AS data_criacao, uf, id_cliente
FROM csv_records WHERE fault IS NULL
UNION ALL BY NAME
SELECT arquivo, linha, fault FROM csv_records WHERE fault IS NOT NULL
