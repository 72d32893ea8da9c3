-- The staged payments of each day of the history, and of all of it.
-- uses: history_days, stage_payments
SELECT fecha_inicio, fecha_fin, count(fecha_pago) AS total_pagos, round(sum(monto_pagado), 2) AS monto_total_pagado,
    count(*) FILTER (tipo_pago = 'PUNTUAL') AS pagos_puntuales,
    count(*) FILTER (tipo_pago = 'TARDIO_PDP') AS pagos_tardios_pdp,
    count(*) FILTER (tipo_pago = 'POST_GESTION') AS pagos_post_gestion,
    count(*) FILTER (tipo_pago = 'ESPONTANEO') AS pagos_espontaneos,
    count(*) FILTER (categoria_efectividad = 'ALTA') AS efectividad_alta,
    count(*) FILTER (categoria_efectividad = 'MEDIA') AS efectividad_media,
    count(*) FILTER (categoria_efectividad = 'BAJA') AS efectividad_baja,
    count(*) FILTER (categoria_efectividad = 'SIN_ATRIBUCION') AS sin_atribucion,
    ((200 * sum((10 * efectividad_atribucion)::BIGINT) + total_pagos) // nullif(2 * total_pagos, 0)) / 1000
        AS score_efectividad_promedio,
    ((20 * sum(dias_entre_gestion_y_pago) + count(dias_entre_gestion_y_pago))
        // nullif(2 * count(dias_entre_gestion_y_pago), 0)) / 10 AS dias_promedio_gestion_pago,
    ((20000 * count(*) FILTER (tiene_gestion_previa) + total_pagos) // nullif(2 * total_pagos, 0)) / 100
        AS pct_con_gestion_previa
FROM (SELECT fecha, fecha FROM history_days UNION SELECT min(fecha), max(fecha) FROM history_days)
    AS periods(fecha_inicio, fecha_fin)
LEFT JOIN stage_payments ON fecha_pago BETWEEN fecha_inicio AND fecha_fin GROUP BY 1, 2
