-- The five newest log rows of every stage.
-- uses: run_log_unified
SELECT stage_name, row_number() OVER (
        PARTITION BY stage_name
        ORDER BY registrado_el DESC, status, fecha_proceso, records_processed, duration_seconds, message,
            archivos_detectados
    ) AS posicion,
    * EXCLUDE (origen, stage_name, modo_ejecucion)
FROM run_log_unified QUALIFY posicion <= 5
