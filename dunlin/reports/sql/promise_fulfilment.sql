-- Each dated promise with the payments that serve it.
-- uses: contacts_unified, payment_context
WITH promises AS (
    SELECT cod_luna, canal_origen, fecha_gestion, fecha_compromiso, max(monto_compromiso) AS monto_prometido
    FROM contacts_unified WHERE es_compromiso AND fecha_compromiso IS NOT NULL GROUP BY ALL
)
SELECT c.*, count(fecha_pago) AS pagos, round(ifnull(sum(monto_pagado), 0), 2) AS monto_pagado,
    min(fecha_pago) AS primer_pago,
    if(pagos > 0, 'CUMPLIDA', if(fecha_compromiso + 7 > DATE '2026-02-28', 'PENDIENTE', 'INCUMPLIDA')) AS estado
FROM promises c LEFT JOIN (FROM payment_context WHERE monto_pagado > 0) p
    ON p.cod_luna = c.cod_luna::VARCHAR AND fecha_pago BETWEEN fecha_gestion AND fecha_compromiso + 7
GROUP BY 1, 2, 3, 4, 5
