SELECT later.id_pedido, later.valor_pagamento, later.processed_at AS charged_at, max(earlier.processed_at) AS previous_at
FROM payments AS later JOIN payments AS earlier USING (id_pedido, valor_pagamento, status)
WHERE later.status AND isfinite(later.valor_pagamento) AND later.valor_pagamento > 0
  AND earlier.processed_at < later.processed_at
GROUP BY ALL
