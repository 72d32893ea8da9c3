-- This month's indicators for the four nearest due buckets, in display order.
-- uses: kpi_due_buckets
SELECT row_number() OVER (ORDER BY cartera, orden_vencimiento, dia_calendario DESC, canal_origen) AS posicion,
    * EXCLUDE (anio, mes, orden_vencimiento, total_pagos_efectivos)
    RENAME (cd_porcentaje AS contacto_directo, ci_porcentaje AS contacto_indirecto)
FROM kpi_due_buckets WHERE (anio, mes) = (2026, 2) AND orden_vencimiento <= 4
