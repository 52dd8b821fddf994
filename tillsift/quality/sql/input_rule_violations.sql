WITH checks AS (
    SELECT data_arquivo,
           unnest(['order_id', 'order_time', 'state', 'price', 'quantity']) AS rule_name,
           unnest([regexp_full_match(id_pedido, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'),
                   created_at IS NOT NULL,
                   regiao IS NOT NULL,
                   isfinite(valor_unitario) AND valor_unitario > 0,
                   quantidade > 0]) AS holds
    FROM lines LEFT JOIN estados USING (uf)
    UNION ALL
    SELECT data_arquivo,
           unnest(['payment_id', 'payment_time', 'method', 'status', 'fraud_flag', 'score']),
           unnest([regexp_full_match(id_pedido, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'),
                   processed_at IS NOT NULL,
                   forma_pagamento IN ('PIX', 'BOLETO', 'CARTAO_CREDITO'),
                   status IS NOT NULL,
                   fraude IS NOT NULL,
                   score BETWEEN 0 AND 1])
    FROM payments
)
SELECT rule_name, date_trunc('month', data_arquivo)::DATE AS delivery_month, count(*) AS row_count,
       count(*) FILTER (holds IS NOT TRUE) AS violations
FROM checks
GROUP BY ALL
