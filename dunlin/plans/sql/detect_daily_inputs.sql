-- What there is to load on each day.
-- uses: history_days, dated_listings, usable_calls
SELECT fecha,
    (SELECT count(*) FROM calendario WHERE fecha BETWEEN fecha_asignacion AND ifnull(fecha_cierre, fecha))
        AS carteras_vigentes,
    fecha IN (SELECT fecha_asignacion FROM calendario) AS es_dia_apertura, carteras_abriendo, fechas_trandeuda,
    archivos_deuda, ifnull(bot, 0) AS gestiones_bot, ifnull(agents, 0) AS gestiones_humano,
    (SELECT count(*) FROM pagos_raw WHERE (fecha_pago AT TIME ZONE 'UTC')::DATE = fecha) AS pagos_detectados,
    archivos_deuda IS NULL AS alerta_sin_archivos, bot IS NULL AS alerta_sin_gestiones
FROM history_days
LEFT JOIN (
    SELECT fecha_asignacion AS fecha, string_agg(archivo, ', ' ORDER BY archivo) AS carteras_abriendo,
        array_to_string(list_sort(list(DISTINCT fecha_trandeuda::VARCHAR)), ', ') AS fechas_trandeuda
    FROM calendario GROUP BY ALL
) USING (fecha)
LEFT JOIN (
    SELECT fecha_proceso AS fecha, string_agg(DISTINCT archivo, ', ' ORDER BY archivo) AS archivos_deuda
    FROM dated_listings WHERE contains(archivo, strftime(fecha_proceso, 'TRAN_DEUDA_%d%m')) GROUP BY ALL
) USING (fecha)
LEFT JOIN (
    SELECT fecha_gestion AS fecha, count(*) FILTER (canal_origen = 'BOT') AS bot,
        count(*) FILTER (canal_origen = 'HUMANO') AS agents
    FROM usable_calls GROUP BY ALL
) USING (fecha)
