SELECT processed_at::DATE AS payment_day, count(*) AS declines
FROM payments
WHERE legit_decline AND processed_at IS NOT NULL
GROUP BY payment_day
