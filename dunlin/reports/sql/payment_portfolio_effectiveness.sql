-- Payments per portfolio type and due category.
-- uses: stage_payments
SELECT cartera, categoria_vencimiento, count(*) AS total_pagos, round(sum(monto_pagado), 2) AS monto_total,
    avg(efectividad_atribucion) AS score_promedio, count(*) FILTER (categoria_efectividad = 'ALTA') AS alta_efectividad,
    ((20000 * count(*) FILTER (tiene_gestion_previa) + total_pagos) // (2 * total_pagos)) / 100 AS pct_con_gestion
FROM stage_payments GROUP BY 1, 2
