-- Rows read and keys inserted or updated on every load day.
-- uses: dated_listings
SELECT fecha_proceso, count(*) AS filas_leidas, count(*) - count(debt) AS filas_descartadas,
    count(DISTINCT debt) AS registros_procesados, count(DISTINCT debt) FILTER (is_new) AS registros_nuevos,
    registros_procesados - registros_nuevos AS registros_actualizados
FROM (
    SELECT fecha_proceso,
        if(is_complete AND fecha_deuda IS NOT NULL, (cod_cuenta, nro_documento, archivo, fecha_deuda), NULL) AS debt,
        fecha_proceso = min(fecha_proceso) OVER (PARTITION BY debt) AS is_new
    FROM dated_listings WHERE creado_el IS NOT NULL
)
GROUP BY 1
