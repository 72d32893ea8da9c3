-- Debt per load day, and its manageable, measurable and covered shares.
-- uses: stage_debts
WITH days AS (
    SELECT fecha_proceso, count(*) AS total_deudas, count(*) FILTER (es_gestionable) AS deudas_gestionables,
        count(*) FILTER (es_medible) AS deudas_medibles, count(*) FILTER (con_calendario) AS deudas_con_calendario,
        count(DISTINCT cod_cuenta) AS cuentas_unicas, count(DISTINCT fecha_deuda) AS fechas_archivo,
        round(ifnull(sum(monto_exigible), 0), 2) AS monto_total,
        round(ifnull(sum(monto_gestionable), 0), 2) AS monto_gestionable,
        round(ifnull(sum(monto_medible), 0), 2) AS monto_medible
    FROM stage_debts GROUP BY ALL
)
SELECT *, ((20000 * deudas_gestionables + total_deudas) // (2 * total_deudas)) / 100 AS pct_gestionable,
    ((20000 * deudas_medibles + total_deudas) // (2 * total_deudas)) / 100 AS pct_medible,
    ((20000 * deudas_con_calendario + total_deudas) // (2 * total_deudas)) / 100 AS pct_cobertura,
    ((20000 * deudas_medibles + deudas_gestionables) // nullif(2 * deudas_gestionables, 0)) / 100
        AS precision_medibilidad,
    5 * deudas_con_calendario >= 4 * total_deudas AS cobertura_buena
FROM days
