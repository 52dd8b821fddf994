-- The terms that the statements in the packages' sql folders build on.
WITH lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(data_criacao, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(data_criacao AS TIMESTAMP) END AS created_at,
           valor_unitario * quantidade AS amount,
           CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS finite_amount
    FROM pedidos
), payments AS (
    SELECT * EXCLUDE (avaliacao_fraude),
           avaliacao_fraude.fraude AS fraude,
           avaliacao_fraude.score AS score,
           CASE WHEN regexp_full_match(data_processamento,
                                       '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                THEN try_cast(data_processamento AS TIMESTAMP) END AS processed_at,
           status IS FALSE AND avaliacao_fraude.fraude IS FALSE AS legit_decline
    FROM pagamentos
), notices AS (
    SELECT *, CASE WHEN regexp_full_match(data_abertura, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                   THEN try_cast(data_abertura AS TIMESTAMP) END AS opened_at
    FROM chargebacks
), spelled_payments AS (
    SELECT *, CASE trim(regexp_replace(upper(strip_accents(forma_pagamento)), '[\s_-]+', ' ', 'g'), ' ')
                  WHEN 'PIX' THEN 'PIX' WHEN 'BOLETO' THEN 'BOLETO'
                  WHEN 'CARTAO CREDITO' THEN 'CARTAO_CREDITO' WHEN 'CARTAO DE CREDITO' THEN 'CARTAO_CREDITO'
                  ELSE forma_pagamento END AS method
    FROM payments
), legitimate_days AS (
    SELECT forma_pagamento, processed_at::DATE AS payment_day, count(*) AS payment_count,
           count(*) FILTER (NOT status) AS declines, declines / payment_count AS decline_rate
    FROM payments
    WHERE NOT fraude AND status IS NOT NULL AND forma_pagamento IS NOT NULL AND processed_at IS NOT NULL
    GROUP BY 1, 2
), daily_decline_rates AS (
    SELECT *, (declines >= 5 AND decline_rate > 2 * baseline_rate) IS TRUE AS spike
    FROM (SELECT *, (SELECT sum(b.declines) / sum(b.payment_count) FROM legitimate_days AS b
                     WHERE b.forma_pagamento = d.forma_pagamento
                       AND d.payment_day - b.payment_day BETWEEN 1 AND 28) AS baseline_rate
          FROM legitimate_days AS d)
), totals AS (
    SELECT id_pedido, uf, created_at AS data_pedido, year(created_at)::INTEGER AS order_year,
           sum(amount) AS valor_total_pedido, count(*) AS line_count
    FROM lines
    GROUP BY id_pedido, uf, created_at
), all_years_report AS (
    SELECT id_pedido, uf, forma_pagamento, valor_total_pedido, data_pedido
    FROM totals JOIN payments USING (id_pedido)
    WHERE legit_decline AND data_pedido IS NOT NULL
), report AS (
    SELECT * FROM all_years_report WHERE year(data_pedido) = 2025
), outcomes AS (
    SELECT id_pedido, bool_or(status IS TRUE) AS paid, bool_or(legit_decline) AS declined,
           bool_or(fraude IS TRUE) AS fraud
    FROM payments
    WHERE id_pedido IS NOT NULL
    GROUP BY id_pedido
), orders_by_id AS (
    SELECT id_pedido, min(id_cliente) AS id_cliente, min(created_at) AS created_at, count(*) AS line_count,
           sum(finite_amount) AS order_value, bool_or(paid IS TRUE) AS paid, bool_or(declined IS TRUE) AS declined
    FROM lines LEFT JOIN outcomes USING (id_pedido)
    WHERE id_pedido IS NOT NULL
    GROUP BY id_pedido
), customer_orders AS (
    SELECT * FROM orders_by_id WHERE id_cliente IS NOT NULL AND created_at IS NOT NULL
), csv_fields AS (
    SELECT arquivo, linha,
           list_transform(regexp_extract_all(';' || texto, ';("(?:[^"\\]|\\.)*"|[^;]*)', 1),
                          lambda x: nullif(CASE WHEN x LIKE '"%"' THEN regexp_replace(x[2:-2], '\\(["\\])', '\1', 'g')
                                                ELSE x END, '')) AS f
    FROM pedidos_csv
    WHERE regexp_matches(texto, '[^ \t]')
    QUALIFY linha > min(linha) OVER (PARTITION BY arquivo)
), csv_records AS (
    SELECT arquivo, linha, f[1] AS id_pedido, f[2] AS produto, try_cast(f[3] AS DOUBLE) AS valor_unitario,
           try_cast(regexp_extract(f[4], '^[+-]?\d+$') AS BIGINT) AS quantidade, f[5] AS data_criacao, f[6] AS uf,
           try_cast(regexp_extract(f[7], '^[+-]?\d+$') AS BIGINT) AS id_cliente,
           CASE WHEN regexp_full_match(f[5], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(f[5] AS TIMESTAMP) END AS created_at,
           CASE WHEN len(f) <> 7 THEN 'fields'
                WHEN NOT regexp_full_match(f[3], 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     OR (f[4] IS NOT NULL AND quantidade IS NULL)
                     OR (f[7] IS NOT NULL AND id_cliente IS NULL) THEN 'number'
                WHEN f[1] IS NULL OR f[5] IS NULL THEN 'missing'
                WHEN created_at IS NULL THEN 'time' END AS fault
    FROM csv_fields
), json_lines AS (
    -- objects is null unless the line is an object or an array of objects.
    SELECT arquivo, linha,
           CASE WHEN len(list_filter(items, lambda x: json_type(x) IS DISTINCT FROM 'OBJECT')) = 0 THEN items END AS objects
    FROM (SELECT *, CASE json_type(parsed) WHEN 'OBJECT' THEN [parsed] WHEN 'ARRAY' THEN json_extract(parsed, '$[*]') END AS items
          FROM (SELECT *, try_cast(texto AS JSON) AS parsed FROM pagamentos_json WHERE regexp_matches(texto, '[^ \t]')))
), json_verdicts AS (
    SELECT *,
           CASE WHEN objects IS NULL THEN 'syntax'
                WHEN len(list_filter(objects, lambda x:
                         json_type(x, '$.valor_pagamento') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                         OR json_type(x, '$.avaliacao_fraude.score') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                         OR json_type(x, '$.status') NOT IN ('NULL', 'BOOLEAN')
                         OR json_type(x, '$.avaliacao_fraude.fraude') NOT IN ('NULL', 'BOOLEAN')
                         OR json_type(x, '$.avaliacao_fraude') NOT IN ('NULL', 'OBJECT'))) > 0 THEN 'type' END AS fault
    FROM json_lines
), json_records AS (
    SELECT arquivo, linha, record_no::INTEGER AS record_no, x ->> '$.id_pedido' AS id_pedido,
           x ->> '$.forma_pagamento' AS forma_pagamento, try_cast(x ->> '$.valor_pagamento' AS DOUBLE) AS valor_pagamento,
           try_cast(x ->> '$.status' AS BOOLEAN) AS status, x ->> '$.data_processamento' AS data_processamento,
           try_cast(x ->> '$.avaliacao_fraude.fraude' AS BOOLEAN) AS fraude,
           try_cast(x ->> '$.avaliacao_fraude.score' AS DOUBLE) AS score
    FROM (SELECT arquivo, linha, unnest(objects) AS x, generate_subscripts(objects, 1) AS record_no
          FROM json_verdicts WHERE fault IS NULL)
)
