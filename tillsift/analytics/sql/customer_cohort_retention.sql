WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month, first_declined) AS cohort_size
    FROM (SELECT id_cliente, date_trunc('month', created_at)::DATE AS cohort_month, declined AS first_declined
          FROM customer_orders
          QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY created_at, id_pedido) = 1)
)
SELECT cohort_month, first_declined, date_diff('month', cohort_month, date_trunc('month', created_at))::INTEGER AS months_since,
       cohort_size, count(DISTINCT id_cliente) AS active_customers, active_customers / cohort_size AS retention
FROM members JOIN customer_orders USING (id_cliente)
GROUP BY 1, 2, 3, 4
