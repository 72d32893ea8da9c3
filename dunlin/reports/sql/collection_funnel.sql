-- Each portfolio's clients by the states that they reached.
-- uses: case_activity, payment_context
SELECT archivo, tipo_cartera, fecha_asignacion, count(*) AS asignados, count(measurable) AS con_deuda,
    count(*) FILTER (measurable) AS medibles, count(calls) AS gestionados, count(*) FILTER (reached) AS contactados,
    count(*) FILTER (promised) AS con_compromiso, count(paid) AS con_pago,
    count(paid) FILTER (promised) AS compromiso_y_pago
FROM case_activity
LEFT JOIN (
    SELECT DISTINCT cod_luna, id_archivo_asignacion AS archivo, true AS paid FROM payment_context WHERE monto_pagado > 0
) USING (cod_luna, archivo)
GROUP BY ALL
