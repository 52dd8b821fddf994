WITH records AS (
    SELECT arquivo, unnest(objects) AS record FROM json_lines
), outer_keys AS (
    SELECT arquivo, e.key AS key_path, e.type AS kind, e.value AS child FROM records, json_each(record) AS e
), all_keys AS (
    SELECT arquivo, key_path, kind FROM outer_keys
    UNION ALL
    SELECT arquivo, key_path || '.' || e.key, e.type FROM outer_keys, json_each(child) AS e WHERE kind = 'OBJECT'
)
SELECT key_path,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS record_count, count(DISTINCT arquivo) AS file_count,
       key_path IN ('id_pedido', 'forma_pagamento', 'valor_pagamento', 'status', 'data_processamento',
                    'avaliacao_fraude', 'avaliacao_fraude.fraude', 'avaliacao_fraude.score') AS declared
FROM all_keys
GROUP BY ALL
