-- Every raw debt row with its load day and the day that its file name gives.
SELECT cod_cuenta, nro_documento, monto_exigible, archivo, loaded AS creado_el, loaded::DATE AS fecha_proceso,
    ddmm <> '' AS has_pattern,
    if(ddmm = '', loaded::DATE, try_cast(year(loaded) || '-' || ddmm[3:4] || '-' || ddmm[1:2] AS DATE)) AS fecha_deuda,
    cod_cuenta || nro_documento || archivo || loaded IS NOT NULL AS is_complete
FROM (
    SELECT *, creado_el AT TIME ZONE 'UTC' AS loaded, regexp_extract(archivo, 'TRAN_DEUDA_([0-9]{4})', 1) AS ddmm
    FROM tran_deuda_raw
)
