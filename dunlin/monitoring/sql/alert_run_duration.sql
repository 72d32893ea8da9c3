-- Run times per stage and day.
-- uses: run_log_unified
SELECT stage_name, registrado_el::DATE AS fecha, count(*) AS ejecuciones,
    count(*) FILTER (duration_seconds > 1800) AS ejecuciones_lentas, max(duration_seconds) AS duracion_maxima,
    avg(duration_seconds) AS duracion_promedio, ejecuciones_lentas > 0 AS alerta
FROM run_log_unified WHERE status <> 'INICIADO' AND duration_seconds IS NOT NULL GROUP BY 1, 2
