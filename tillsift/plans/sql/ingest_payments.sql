SELECT arquivo, linha, 1 AS record_no, fault FROM json_verdicts WHERE fault IS NOT NULL
UNION ALL BY NAME
SELECT arquivo, linha, record_no, 'missing' AS fault FROM json_records WHERE id_pedido IS NULL
UNION ALL BY NAME
SELECT * FROM json_records WHERE id_pedido IS NOT NULL
