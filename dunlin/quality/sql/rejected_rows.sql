-- Every raw row, counted under the first reason to reject it.
-- uses: dated_listings, feed_rows
SELECT tabla, ifnull(reason, 'ACEPTADO') AS motivo, count(*) AS filas
FROM (
    SELECT 'asignacion_raw', CASE WHEN cod_luna || cuenta || archivo IS NULL THEN 'CAMPO_NULO'
        WHEN archivo NOT IN (SELECT archivo || '.txt' FROM calendario) THEN 'SIN_CALENDARIO' END
    FROM asignacion_raw
    UNION ALL
    SELECT 'tran_deuda_raw', CASE WHEN NOT is_complete THEN 'CAMPO_NULO'
        WHEN fecha_deuda IS NULL THEN 'FECHA_INVALIDA' END
    FROM dated_listings
    UNION ALL
    SELECT 'contactos_' || lower(canal_origen), CASE WHEN document IS NULL OR fecha_gestion IS NULL THEN 'CAMPO_NULO'
        WHEN cod_luna IS NULL THEN 'DOCUMENTO_INVALIDO' WHEN year(fecha_gestion) < 2025 THEN 'FECHA_INVALIDA' END
    FROM feed_rows
    UNION ALL
    SELECT 'pagos_raw', CASE WHEN nro_documento || fecha_pago || monto_cancelado IS NULL THEN 'CAMPO_NULO' END
    FROM pagos_raw
) AS screened(tabla, reason)
GROUP BY ALL
