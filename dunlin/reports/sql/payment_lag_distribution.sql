-- Payments by the days since their call.
-- uses: stage_payments
WITH bands(rango_dias, orden, shortest, longest) AS (
    VALUES ('SIN_GESTION', 1, -1, -1), ('MISMO_DIA', 2, 0, 0), ('1_A_3_DIAS', 3, 1, 3), ('4_A_7_DIAS', 4, 4, 7),
        ('8_A_15_DIAS', 5, 8, 15), ('16_A_30_DIAS', 6, 16, 30), ('MAS_30_DIAS', 7, 31, 2147483647)
)
SELECT rango_dias, orden::BIGINT AS orden, count(*) AS cantidad_pagos, round(sum(monto_pagado), 2) AS monto_total,
    avg(efectividad_atribucion) AS score_promedio, ((20000 * count(*) + n) // (2 * n)) / 100 AS porcentaje_del_total
FROM (SELECT *, count(*) OVER () AS n FROM stage_payments)
JOIN bands ON ifnull(dias_entre_gestion_y_pago, -1) BETWEEN shortest AND longest
GROUP BY 1, 2, n
