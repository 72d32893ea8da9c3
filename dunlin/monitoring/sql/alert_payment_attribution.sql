-- Coverage and mean score of each day's payments.
-- uses: daily_payments, stage_payments
SELECT fecha_pago, count(*) AS pagos_recibidos, count(cod_luna) AS pagos_con_contexto,
    ((20000 * pagos_con_contexto + pagos_recibidos) // (2 * pagos_recibidos)) / 100 AS pct_cobertura,
    avg(efectividad_atribucion) AS score_promedio, 10 * pagos_con_contexto < 9 * pagos_recibidos AS alerta_cobertura,
    ifnull(sum(efectividad_atribucion::DECIMAL(2, 1)) < 0.3 * pagos_con_contexto, false) AS alerta_score
FROM daily_payments LEFT JOIN stage_payments USING (nro_documento, fecha_pago)
GROUP BY 1
