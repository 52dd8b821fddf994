WITH cases AS (
    SELECT opened_at::DATE AS opened_on,
           (SELECT min(p.processed_at) FROM payments AS p
            WHERE p.id_pedido = d.id_pedido AND p.status AND p.processed_at >= d.opened_at)::DATE AS closed_on
    FROM (SELECT id_pedido, min(processed_at) AS opened_at FROM payments
          WHERE legit_decline AND id_pedido IS NOT NULL AND processed_at IS NOT NULL GROUP BY id_pedido) AS d
), calendar AS (
    SELECT unnest(generate_series(min(opened_on), max(coalesce(closed_on, opened_on)), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM cases
)
SELECT calendar_day, count(*) FILTER (opened_on = calendar_day) AS opened,
       count(*) FILTER (closed_on = calendar_day) AS closed,
       count(*) FILTER (closed_on IS NULL OR closed_on > calendar_day) AS open_at_end
FROM calendar JOIN cases ON opened_on <= calendar_day
GROUP BY calendar_day
