WITH scored AS (
    SELECT date_trunc('month', processed_at)::DATE AS payment_month, score,
           len(list_filter(range(1, 10), lambda edge: score >= edge / 10)) AS bin
    FROM payments WHERE processed_at IS NOT NULL AND score BETWEEN 0 AND 1
), monthly_bins AS (
    SELECT payment_month, count(*) AS payment_count, avg(score) AS mean_score, unnest(range(10)) AS bin
    FROM scored GROUP BY payment_month
), shares AS (
    SELECT *,
           ((SELECT count(*) FROM scored AS s WHERE s.payment_month = m.payment_month AND s.bin = m.bin) + 1)
               / (payment_count + 10) AS own,
           ((SELECT count(*) FROM scored AS s WHERE year(s.payment_month) = 2024 AND s.bin = m.bin) + 1)
               / ((SELECT count(*) FROM scored AS s WHERE year(s.payment_month) = 2024) + 10) AS baseline
    FROM monthly_bins AS m
)
SELECT payment_month, payment_count, mean_score, sum((own - baseline) * ln(own / baseline)) AS psi FROM shares GROUP BY ALL
