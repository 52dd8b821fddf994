SELECT window_start, forma_pagamento, count(*) AS payment_count, count(*) FILTER (legit_decline) AS legit_declines,
       legit_declines / payment_count AS decline_rate
FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, processed_at) - unnest([INTERVAL 0 MINUTE, INTERVAL 30 MINUTE]) AS window_start
      FROM payments WHERE data_arquivo - processed_at::DATE <= 7)
GROUP BY window_start, forma_pagamento
