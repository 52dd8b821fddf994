WITH rates AS (
    SELECT list_max(list_filter([0, 50, 100, 250, 500, 1000, 2500, 5000, 10000],
                                lambda edge: edge <= valor_pagamento)) AS amount_from,
           method, count(*) AS payment_count, count(*) FILTER (NOT status) AS declines,
           declines / payment_count AS decline_rate
    FROM spelled_payments
    WHERE NOT fraude AND status IS NOT NULL AND isfinite(valor_pagamento) AND valor_pagamento > 0
    GROUP BY 1, 2
)
SELECT *, greatest(0, declines - payment_count * (SELECT min(decline_rate) FROM rates AS other
                                                  WHERE other.amount_from = rates.amount_from
                                                    AND other.method IN ('PIX', 'BOLETO', 'CARTAO_CREDITO')))
           AS avoidable_declines
FROM rates
