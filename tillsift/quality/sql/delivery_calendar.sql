WITH delivered AS (
    SELECT 'pedidos' AS feed, data_arquivo, data_arquivo - created_at::DATE AS lag_days, 1 AS one FROM lines
    UNION ALL
    SELECT 'pagamentos', data_arquivo, data_arquivo - processed_at::DATE, 1 FROM payments
), calendar AS (
    SELECT feed, unnest(generate_series(min(data_arquivo), max(data_arquivo), INTERVAL 1 DAY))::DATE AS data_arquivo
    FROM delivered GROUP BY feed
)
SELECT feed, data_arquivo, count(one) AS row_count, count(one) FILTER (lag_days > 0) AS late_count,
       count(one) FILTER (lag_days IS NULL) AS untimed_count, max(lag_days)::INTEGER AS max_lag_days
FROM calendar LEFT JOIN delivered USING (feed, data_arquivo)
GROUP BY ALL
