-- The area under the curve from the frauds' mean ranks (Mann-Whitney).
SELECT forma_pagamento, count(*) FILTER (fraude) AS fraud_count, count(*) FILTER (NOT fraude) AS legit_count,
       (sum(mean_rank) FILTER (fraude) - fraud_count * (fraud_count + 1) / 2) / nullif(fraud_count * legit_count, 0) AS roc_auc,
       avg((score - fraude::INTEGER) ** 2) AS brier
FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
      FROM payments
      WHERE fraude IS NOT NULL AND score BETWEEN 0 AND 1
      WINDOW rising AS (PARTITION BY forma_pagamento ORDER BY score))
GROUP BY forma_pagamento
