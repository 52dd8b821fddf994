SELECT id_pedido, forma_pagamento, status AS status_pagamento, fraude FROM payments WHERE status IS FALSE
