-- Each month's payments by type and effectiveness class.
-- uses: stage_payments
SELECT date_trunc('month', fecha_pago)::DATE AS mes, count(*) AS total_pagos,
    round(sum(monto_pagado), 2) AS monto_total,
    count(*) FILTER (tipo_pago = 'PUNTUAL') AS pagos_puntuales,
    count(*) FILTER (tipo_pago = 'TARDIO_PDP') AS pagos_tardios_pdp,
    count(*) FILTER (tipo_pago = 'POST_GESTION') AS pagos_post_gestion,
    count(*) FILTER (tipo_pago = 'ESPONTANEO') AS pagos_espontaneos,
    count(*) FILTER (categoria_efectividad = 'ALTA') AS efectividad_alta,
    count(*) FILTER (categoria_efectividad = 'MEDIA') AS efectividad_media,
    count(*) FILTER (categoria_efectividad = 'BAJA') AS efectividad_baja,
    count(*) FILTER (categoria_efectividad = 'SIN_ATRIBUCION') AS sin_atribucion,
    avg(efectividad_atribucion) AS score_promedio, avg(dias_entre_gestion_y_pago) AS dias_promedio,
    ((20000 * count(*) FILTER (tiene_gestion_previa) + total_pagos) // (2 * total_pagos)) / 100
        AS pct_con_gestion_previa,
    ((20000 * count(*) FILTER (es_pago_con_pdp) + total_pagos) // (2 * total_pagos)) / 100 AS pct_con_pdp
FROM stage_payments GROUP BY 1
