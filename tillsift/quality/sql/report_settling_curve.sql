WITH completed AS (
    SELECT id_pedido, uf, created_at, max(data_arquivo) AS completed_on
    FROM lines WHERE year(created_at) = 2025 GROUP BY ALL
), lags AS (
    SELECT (greatest(completed_on, data_arquivo) - created_at::DATE)::INTEGER AS lag_days
    FROM completed JOIN payments USING (id_pedido) WHERE legit_decline
)
SELECT *, (SELECT avg((lags.lag_days <= counted.lag_days)::INTEGER) FROM lags) AS settled_share
FROM (SELECT lag_days, count(*) AS report_rows FROM lags GROUP BY lag_days) AS counted
