WITH headers AS (
    SELECT arquivo, arg_min(texto, linha) AS header_text, count(*) - 1 AS record_count
    FROM pedidos_csv WHERE regexp_matches(texto, '[^ \t]') GROUP BY arquivo
), named AS (
    SELECT *,
           list_transform(string_split(regexp_replace(header_text, '^\x{FEFF}|"', '', 'g'), ';'),
                          lambda x: lower(trim(x, ' '))) AS found,
           ['id_pedido', 'produto', 'valor_unitario', 'quantidade', 'data_criacao', 'uf', 'id_cliente'] AS expected
    FROM headers
)
SELECT arquivo, header_text,
       CASE WHEN found = expected THEN 'ok'
            WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
            WHEN NOT list_has_any(found, expected) THEN 'missing'
            ELSE 'different' END AS verdict,
       record_count
FROM named
