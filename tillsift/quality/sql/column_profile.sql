WITH cells AS (
    SELECT 'pedidos' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(* EXCLUDE (data_arquivo))::VARCHAR FROM pedidos)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente))
    UNION ALL
    SELECT 'pagamentos', column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        id_pedido, forma_pagamento, valor_pagamento, status, data_processamento, fraude, score))
), typed AS (
    SELECT *,
           CASE WHEN column_name IN ('valor_unitario', 'quantidade', 'id_cliente', 'valor_pagamento', 'score')
                THEN try_cast(cell AS DOUBLE) END AS figure
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT CASE WHEN figure = 0 THEN '0' ELSE cell END) AS distinct_count,
       min(figure) FILTER (isfinite(figure)) AS min_value, max(figure) FILTER (isfinite(figure)) AS max_value,
       max(length(cell)) FILTER (figure IS NULL AND column_name NOT IN ('status', 'fraude'))::INTEGER AS max_length
FROM typed
GROUP BY ALL
