WITH sequenced AS (
    SELECT status, forma_pagamento AS to_method, lag(status) OVER in_time AS from_status,
           lag(forma_pagamento) OVER in_time AS from_method
    FROM (SELECT DISTINCT id_pedido, processed_at, status, forma_pagamento FROM payments
          WHERE id_pedido IS NOT NULL AND status IS NOT NULL AND processed_at IS NOT NULL)
    WINDOW in_time AS (PARTITION BY id_pedido ORDER BY processed_at, status, forma_pagamento NULLS FIRST)
)
SELECT from_method, to_method, count(*) AS retries, count(*) FILTER (status) AS approved, approved / retries AS approval_rate
FROM sequenced
WHERE NOT from_status
GROUP BY from_method, to_method
