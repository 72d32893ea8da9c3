-- Money credited to operators, ranked per month and channel.
-- uses: stage_payments
SELECT *,
    row_number() OVER (PARTITION BY mes, canal_atribuido ORDER BY monto_total DESC, operador_atribuido) AS posicion
FROM (
    SELECT date_trunc('month', fecha_pago)::DATE AS mes, canal_atribuido, operador_atribuido, count(*) AS total_pagos,
        count(DISTINCT cod_luna) AS clientes, count(*) FILTER (es_pago_con_pdp) AS pagos_con_pdp,
        count(*) FILTER (pago_es_puntual) AS pagos_puntuales, round(sum(monto_pagado), 2) AS monto_total,
        avg(efectividad_atribucion) AS score_promedio
    FROM stage_payments WHERE tiene_gestion_previa GROUP BY ALL
)
