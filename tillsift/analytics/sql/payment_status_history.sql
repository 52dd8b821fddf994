WITH instants AS (
    SELECT id_pedido, processed_at, bool_or(status) AS status
    FROM payments WHERE id_pedido IS NOT NULL AND status IS NOT NULL AND processed_at IS NOT NULL GROUP BY ALL
), periods AS (
    SELECT id_pedido, status, min(processed_at) AS valid_from, count(*) AS attempts
    FROM (SELECT *, row_number() OVER (PARTITION BY id_pedido ORDER BY processed_at)
                    - row_number() OVER (PARTITION BY id_pedido, status ORDER BY processed_at) AS island
          FROM instants)
    GROUP BY id_pedido, status, island
)
SELECT id_pedido, (row_number() OVER in_time)::INTEGER AS version_no, status, valid_from,
       lead(valid_from) OVER in_time AS valid_to, attempts
FROM periods
WINDOW in_time AS (PARTITION BY id_pedido ORDER BY valid_from)
