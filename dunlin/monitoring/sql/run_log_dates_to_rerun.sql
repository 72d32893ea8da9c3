-- Stages and dates whose newest log rows show no finished run.
-- uses: run_log_unified
WITH entries AS (
    SELECT *, status IN ('COMPLETADO', 'SUCCESS', 'WARNING') AS finished,
        registrado_el = max(registrado_el) OVER (PARTITION BY stage_name, fecha_proceso) AS newest
    FROM run_log_unified WHERE fecha_proceso IS NOT NULL
)
SELECT stage_name, fecha_proceso, if(bool_or(newest AND status = 'ERROR'), 'ERROR', 'SIN_TERMINAR') AS motivo,
    max(registrado_el) AS ultimo_registro, count(DISTINCT registrado_el) FILTER (status = 'INICIADO') AS intentos,
    max(registrado_el) FILTER (finished) AS ultimo_exito
FROM entries GROUP BY 1, 2 HAVING NOT bool_or(newest AND finished)
