-- The alerts of all rules under the two shipped profiles. Each figure is a fraction that is set against its limit.
-- uses: alert_run_duration, alert_volume, dq_summary, alert_debt_measurability, alert_contact_effectiveness
-- uses: homologation_rates, alert_payment_attribution, detect_daily_inputs
WITH limits(regla, is_ceiling, base, adjusted) AS (
    VALUES ('DURACION', true, 1800, 3600), ('VOLUMEN', true, 50, 25), ('CALIDAD', false, 95, 75),
        ('RATIO', true, 30, 15), ('EFECTIVIDAD', true, 30, 10), ('HOMOLOGACION', false, 80, 90),
        ('COBERTURA', false, 90, 95), ('SCORE', false, 0.3, 0.5)
), series(regla, kind, fecha, ambito, valor, hits, n) AS (
    SELECT 'VOLUMEN', stage_name, fecha, stage_name, variacion_pct, registros, 1 FROM alert_volume
    UNION ALL
    SELECT 'RATIO', es_dia_apertura::VARCHAR, fecha_proceso, 'GENERAL', ratio, medibles, total_deudas
    FROM alert_debt_measurability
    UNION ALL
    SELECT 'EFECTIVIDAD', canal_origen, fecha_gestion, canal_origen, efectividad,
        round(efectividad * total_gestiones)::BIGINT, total_gestiones
    FROM alert_contact_effectiveness
), figures(regla, fecha, ambito, valor, numerator, denominator) AS (
    SELECT regla, d.fecha, d.ambito, d.valor, 100 * abs(d.hits * sum(e.n) - sum(e.hits) * d.n), sum(e.hits) * d.n
    FROM series d JOIN series e USING (regla, kind) WHERE e.fecha < d.fecha GROUP BY 1, 2, 3, 4, d.hits, d.n
    UNION ALL
    SELECT 'DURACION', fecha, stage_name, duracion_maxima, ceil(duracion_maxima)::BIGINT, 1 FROM alert_run_duration
    UNION ALL
    SELECT 'CALIDAD', DATE '2026-02-28', stage_name, success_rate, round(100 * success_rate)::BIGINT, 100 FROM dq_summary
    UNION ALL
    SELECT 'HOMOLOGACION', fecha_gestion, canal_origen, pct_homologacion, 100 * homologadas, total_gestiones
    FROM homologation_rates
    UNION ALL
    SELECT 'COBERTURA', fecha_pago, 'GENERAL', pct_cobertura, 100 * pagos_con_contexto, pagos_recibidos
    FROM alert_payment_attribution
    UNION ALL
    SELECT 'SCORE', fecha_pago, 'GENERAL', score_promedio, round(10 * score_promedio * pagos_con_contexto)::BIGINT,
        10 * pagos_con_contexto
    FROM alert_payment_attribution
), flags(regla, fecha) AS (
    SELECT 'SIN_ARCHIVOS', fecha FROM detect_daily_inputs WHERE alerta_sin_archivos
    UNION ALL SELECT 'SIN_GESTIONES', fecha FROM detect_daily_inputs WHERE alerta_sin_gestiones
    UNION ALL SELECT 'SIN_MEDIBLES', fecha_proceso FROM alert_debt_measurability WHERE alerta_sin_medibles
    UNION ALL
    SELECT 'MEDIBLES_SUBSIGUIENTE', fecha_proceso FROM alert_debt_measurability WHERE alerta_medibles_subsiguiente
), profiles(perfil) AS (VALUES ('BASE'), ('AJUSTADO')), judged AS (
    SELECT *, if(perfil = 'BASE', base, adjusted) AS bound FROM figures JOIN limits USING (regla), profiles
)
SELECT perfil, regla, fecha, ambito, valor::DOUBLE AS valor, bound::DOUBLE AS umbral FROM judged
WHERE if(is_ceiling, 1, -1) * (10 * numerator - (10 * bound)::BIGINT * denominator) > 0
UNION ALL
SELECT perfil, regla, fecha, 'GENERAL', NULL, NULL FROM flags, profiles
WHERE (perfil, regla) <> ('AJUSTADO', 'MEDIBLES_SUBSIGUIENTE')
