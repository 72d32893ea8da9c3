-- Both shapes of run log under the same columns.
WITH a AS (
    SELECT *, try(parametros ->> '$.fecha_proceso') AS stated FROM run_log_a
), entries AS (
    SELECT 'B' AS origen, * FROM run_log_b
    UNION ALL
    SELECT 'A', ifnull(fecha_fin, fecha_inicio), etapa,
        min(if(regexp_full_match(stated, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(stated AS DATE), NULL))
            OVER (PARTITION BY proceso, etapa, fecha_inicio),
        estado, registros_procesados, trunc((epoch_us(fecha_fin) - epoch_us(fecha_inicio)) / 1000000),
        ifnull(mensaje_error, observaciones), parametros
    FROM a
)
SELECT origen, registrado_el AT TIME ZONE 'UTC' AS registrado_el,
    regexp_replace(upper(stage_name), '^STAGE_', '') AS stage_name, fecha_proceso, status, records_processed,
    duration_seconds, message, try(execution_parameters ->> '$.modo_ejecucion') AS modo_ejecucion,
    try(execution_parameters ->> '$.archivos_detectados') AS archivos_detectados
FROM entries
