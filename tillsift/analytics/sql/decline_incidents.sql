WITH spikes AS (
    SELECT * FROM daily_decline_rates WHERE spike
), started AS (
    -- An incident starts on a spike day that does not follow another.
    SELECT *, max(CASE WHEN NOT follows THEN payment_day END)
                  OVER (PARTITION BY forma_pagamento ORDER BY payment_day) AS first_day
    FROM (SELECT *, EXISTS (FROM spikes AS e
                            WHERE e.forma_pagamento = s.forma_pagamento
                              AND e.payment_day = s.payment_day - 1) AS follows
          FROM spikes AS s)
), incidents AS (
    SELECT forma_pagamento, first_day, max(payment_day) AS last_day,
           sum(payment_count)::BIGINT AS payment_count, sum(declines)::BIGINT AS declines,
           any_value(baseline_rate) FILTER (payment_day = first_day) AS baseline_rate
    FROM started
    GROUP BY forma_pagamento, first_day
)
SELECT *, declines - payment_count * baseline_rate AS excess_declines FROM incidents
