WITH judged AS (
    SELECT method, fraude, score, try_cast(round_even(valor_pagamento * 100, 0) AS HUGEINT) AS cents
    FROM spelled_payments
    WHERE fraude IS NOT NULL AND score BETWEEN 0 AND 1 AND cents > 0
), trials AS (
    -- A cut-off of 101 blocks nothing.
    SELECT method, cutoff, sum(CASE WHEN fraude THEN cents ELSE 0 END) AS fraud_cents,
           sum(CASE WHEN score < cutoff / 100 THEN 0 WHEN fraude THEN 100 * cents ELSE -30 * cents END) AS gain
    FROM (SELECT *, unnest(range(102)) AS cutoff FROM judged)
    GROUP BY method, cutoff
)
SELECT method, nullif(cutoff, 101)::INTEGER AS cutoff_pct, fraud_cents / 100 AS fraud_value,
       gain / 10000 AS saved_value
FROM trials
QUALIFY row_number() OVER (PARTITION BY method ORDER BY gain DESC, cutoff DESC) = 1
