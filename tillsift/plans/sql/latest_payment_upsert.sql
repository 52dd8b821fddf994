SELECT id_pedido, processed_at, data_arquivo, status, forma_pagamento, valor_pagamento, fraude
FROM payments
WHERE id_pedido IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_pedido
    ORDER BY processed_at DESC NULLS LAST, data_arquivo DESC, status DESC NULLS LAST,
             forma_pagamento DESC NULLS LAST, valor_pagamento DESC NULLS LAST, fraude DESC NULLS LAST) = 1
