-- Debts by file date, and the share of them that is measurable.
-- uses: stage_debts
SELECT fecha_deuda, con_calendario, count(*) AS total_deudas, count(*) FILTER (es_gestionable) AS gestionables,
    count(*) FILTER (es_medible) AS medibles, round(ifnull(sum(monto_exigible), 0), 2) AS monto_total,
    round(ifnull(sum(monto_medible), 0), 2) AS monto_medible,
    ((20000 * medibles + total_deudas) // (2 * total_deudas)) / 100 AS pct_medible
FROM stage_debts GROUP BY 1, 2
