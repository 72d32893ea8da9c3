-- Money and paying cases per cohort and week, each week counted afresh from all payments up to it.
-- uses: stage_assignments, payment_context
WITH cases AS (
    SELECT cod_luna, archivo AS id_archivo_asignacion, date_trunc('month', fecha_asignacion)::DATE AS cohorte,
        tipo_cartera, count(*) OVER (PARTITION BY cohorte, tipo_cartera) AS casos
    FROM stage_assignments WHERE flag_cliente_unico = 1
), paid AS (
    SELECT *, (fecha_pago - fecha_ultima_asignacion) // 7 AS paid_week
    FROM payment_context JOIN cases USING (cod_luna, id_archivo_asignacion)
)
SELECT cohorte, tipo_cartera, semana, casos, round(sum(monto_pagado) FILTER (paid_week = semana), 2) AS monto_semana,
    round(sum(monto_pagado), 2) AS monto_acumulado,
    count(DISTINCT (cod_luna, id_archivo_asignacion)) FILTER (monto_pagado > 0) AS pagadores_acumulados,
    ((20000 * pagadores_acumulados + casos) // (2 * casos)) / 100 AS pct_pagadores
FROM (SELECT DISTINCT cohorte, tipo_cartera, paid_week AS semana FROM paid) JOIN paid USING (cohorte, tipo_cartera)
WHERE paid_week <= semana GROUP BY 1, 2, 3, 4
