SELECT date_trunc('month', processed_at)::DATE AS payment_month, forma_pagamento,
       count(*) FILTER (status AND NOT fraude) AS approved_legit, count(*) FILTER (status AND fraude) AS approved_fraud,
       count(*) FILTER (legit_decline) AS declined_legit, count(*) FILTER (NOT status AND fraude) AS declined_fraud,
       count(*) FILTER (status IS NULL OR fraude IS NULL) AS undecided,
       declined_legit / nullif(declined_legit + approved_legit, 0) AS false_decline_rate
FROM payments
GROUP BY 1, 2
