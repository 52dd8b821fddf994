WITH ids AS (
    SELECT id_pedido, translate(id_pedido, ' -', '') AS bare,
           CASE WHEN regexp_full_match(bare, '[0-9a-fA-F]{32}') THEN bare::UUID::VARCHAR
                ELSE id_pedido END AS standard_id
    FROM (SELECT id_pedido FROM pedidos UNION SELECT id_pedido FROM pagamentos)
), clean_lines AS (
    SELECT DISTINCT standard_id, produto, valor_unitario, quantidade, amount, created_at, id_cliente,
           CASE WHEN regexp_full_match(uf, ' *[a-zA-Z]{2} *') THEN upper(trim(uf)) END AS code
    FROM lines JOIN ids USING (id_pedido)
), clean_declines AS (
    SELECT DISTINCT standard_id, method, valor_pagamento, data_processamento, score
    FROM spelled_payments JOIN ids USING (id_pedido) WHERE legit_decline
)
SELECT standard_id AS id_pedido, code AS uf, method AS forma_pagamento, valor_total_pedido,
       created_at AS data_pedido
FROM (SELECT standard_id, code, created_at, sum(amount) AS valor_total_pedido FROM clean_lines GROUP BY ALL)
JOIN clean_declines USING (standard_id)
WHERE year(created_at) = 2025
