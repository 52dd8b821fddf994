WITH claims AS (
    SELECT id_chargeback, id_pedido, motivo, valor_estornado, opened_at FROM notices
    QUALIFY row_number() OVER (PARTITION BY id_chargeback ORDER BY data_arquivo DESC, valor_estornado DESC,
                               data_abertura DESC, id_pedido DESC, motivo DESC) = 1
), charges AS (
    SELECT DISTINCT id_pedido, processed_at, valor_pagamento FROM payments WHERE status
), charged AS (
    SELECT id_chargeback, max(processed_at) AS charged_at,
           sum(CASE WHEN isfinite(valor_pagamento) THEN valor_pagamento ELSE 0 END) AS charged_value
    FROM claims JOIN charges USING (id_pedido) WHERE processed_at <= opened_at GROUP BY 1
), claimed AS (
    SELECT c.id_chargeback, sum(CASE WHEN isfinite(e.valor_estornado) THEN e.valor_estornado ELSE 0 END) AS claimed_value
    FROM claims AS c JOIN claims AS e USING (id_pedido) WHERE e.opened_at <= c.opened_at GROUP BY 1
)
SELECT *, CASE WHEN opened_at IS NULL THEN 'untimed' WHEN charged_at IS NULL THEN 'no_charge'
               WHEN round(claimed_value - charged_value, 6) > 0.005 THEN 'excess' ELSE 'matched' END AS verdict
FROM claims LEFT JOIN (FROM charged JOIN claimed USING (id_chargeback)) USING (id_chargeback)
