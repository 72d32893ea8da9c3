-- Debts by file date and their portfolio's measuring day.
-- uses: stage_debts
SELECT fecha_deuda, fecha_trandeuda,
    CASE fecha_deuda = fecha_trandeuda WHEN true THEN 'COINCIDE' WHEN false THEN 'NO_COINCIDE' ELSE 'SIN_CALENDARIO' END
        AS estado_coincidencia,
    count(*) AS total_deudas, count(*) FILTER (es_gestionable) AS gestionables,
    count(*) FILTER (es_medible) AS medibles,
    round(ifnull(sum(monto_exigible), 0), 2) AS monto_total, round(ifnull(sum(monto_medible), 0), 2) AS monto_medible
FROM stage_debts GROUP BY 1, 2
