-- Measurable debt per load day under the former and the current rule.
-- uses: stage_debts
SELECT fecha_proceso, count(*) FILTER (formerly) AS medibles_anterior, count(*) FILTER (es_medible) AS medibles_actual,
    count(*) FILTER (formerly AND es_medible) AS medibles_ambas,
    medibles_anterior - medibles_actual AS diferencia_cantidad,
    round(ifnull(sum(monto_exigible) FILTER (formerly), 0), 2) AS monto_anterior,
    round(ifnull(sum(monto_exigible) FILTER (es_medible), 0), 2) AS monto_actual,
    round(monto_anterior - monto_actual, 2) AS diferencia_monto,
    if(diferencia_cantidad >= 0, 'OK', 'WARN') AS validacion
FROM (SELECT *, es_gestionable AND tipo_activacion = 'APERTURA' AS formerly FROM stage_debts) GROUP BY 1
