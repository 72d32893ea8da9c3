-- What each day's own rows make of the debt stage, for every day of the history.
-- uses: history_days, dated_listings, stage_assignments
WITH delivered AS (
    FROM dated_listings WHERE is_complete AND fecha_deuda IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY fecha_proceso, cod_cuenta, nro_documento, archivo ORDER BY creado_el DESC, monto_exigible DESC
    ) = 1
), held AS (
    SELECT fecha_proceso, d.cod_cuenta, fecha_deuda, monto_exigible::DECIMAL(24, 6) AS amount,
        a.archivo IS NOT NULL AS manageable, ifnull(fecha_trandeuda = fecha_deuda, false) AS measurable
    FROM delivered d LEFT JOIN stage_assignments a ON a.cod_cuenta = d.cod_cuenta AND fecha_asignacion <= fecha_deuda
    QUALIFY row_number() OVER (
        PARTITION BY fecha_proceso, d.cod_cuenta, nro_documento, d.archivo
        ORDER BY fecha_asignacion DESC, a.archivo, cod_luna
    ) = 1
), days AS (
    SELECT fecha AS fecha_proceso, count(archivo) > 0 AS es_dia_apertura,
        string_agg(DISTINCT fecha_trandeuda::VARCHAR, ', ' ORDER BY fecha_trandeuda::VARCHAR) AS measuring_days
    FROM history_days LEFT JOIN calendario ON fecha_asignacion = fecha GROUP BY 1
)
SELECT fecha_proceso, es_dia_apertura, measuring_days AS fechas_trandeuda_calendario,
    count(cod_cuenta) AS total_deudas, round(sum(amount), 2)::DOUBLE AS monto_total,
    count(*) FILTER (manageable) AS deudas_gestionables,
    round(sum(CASE manageable WHEN true THEN amount WHEN false THEN 0 END), 2)::DOUBLE AS monto_gestionable_total,
    count(*) FILTER (measurable) AS deudas_medibles_por_trandeuda,
    round(sum(CASE measurable WHEN true THEN amount WHEN false THEN 0 END), 2)::DOUBLE AS monto_medible_por_trandeuda,
    count(DISTINCT cod_cuenta) AS clientes_unicos,
    count(DISTINCT fecha_deuda) FILTER (fecha_deuda IN (SELECT fecha_trandeuda FROM calendario)) AS fechas_con_calendario
FROM days LEFT JOIN held USING (fecha_proceso) GROUP BY 1, 2, 3
