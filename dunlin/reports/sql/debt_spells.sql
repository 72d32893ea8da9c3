-- Each account's runs of consecutive file days.
-- uses: dated_listings
WITH listed AS (
    SELECT *, max(fecha_deuda) OVER () AS last_file_day,
        dense_rank() OVER (ORDER BY fecha_deuda) - dense_rank() OVER (PARTITION BY cod_cuenta ORDER BY fecha_deuda)
            AS days_missed
    FROM dated_listings WHERE is_complete AND has_pattern AND fecha_deuda <= DATE '2026-02-28'
)
SELECT cod_cuenta, row_number() OVER (PARTITION BY cod_cuenta ORDER BY days_missed) AS secuencia,
    min(fecha_deuda) AS desde, max(fecha_deuda) AS hasta, count(DISTINCT fecha_deuda) AS dias_listada,
    count(DISTINCT nro_documento) AS documentos, secuencia > 1 AS es_reactivacion,
    CASE WHEN hasta = last_file_day THEN 'ACTIVA'
        WHEN secuencia < count(*) OVER (PARTITION BY cod_cuenta) THEN 'INACTIVA'
        ELSE 'CERRADA' END AS estado_deuda
FROM listed GROUP BY cod_cuenta, days_missed, last_file_day
