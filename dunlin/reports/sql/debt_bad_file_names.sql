-- Debt files whose name gives no usable date.
-- uses: dated_listings
SELECT archivo,
    CASE WHEN NOT has_pattern THEN 'SIN_PATRON' WHEN fecha_deuda IS NULL THEN 'FECHA_IMPOSIBLE'
        WHEN fecha_deuda > fecha_proceso THEN 'FECHA_FUTURA' END AS problema,
    count(*) AS registros_afectados, min(creado_el) AS primera_carga, max(creado_el) AS ultima_carga
FROM dated_listings WHERE archivo IS NOT NULL AND creado_el IS NOT NULL AND problema IS NOT NULL GROUP BY ALL
