-- The last version of every debt, with the assignment that it falls under.
-- uses: dated_listings, stage_assignments
WITH kept AS (
    SELECT * FROM dated_listings WHERE is_complete AND fecha_deuda IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cod_cuenta, nro_documento, archivo, fecha_deuda ORDER BY creado_el DESC, monto_exigible DESC
    ) = 1
), held AS (
    SELECT d.cod_cuenta, nro_documento, d.archivo, fecha_deuda, monto_exigible, creado_el, fecha_proceso, cod_luna,
        a.archivo AS archivo_cartera, tipo_cartera, segmento_gestion, fecha_trandeuda,
        a.archivo IS NOT NULL AS es_gestionable, ifnull(fecha_trandeuda = fecha_deuda, false) AS es_medible
    FROM kept d LEFT JOIN stage_assignments a ON a.cod_cuenta = d.cod_cuenta AND fecha_asignacion <= fecha_deuda
    QUALIFY row_number() OVER (
        PARTITION BY d.cod_cuenta, nro_documento, d.archivo, fecha_deuda
        ORDER BY fecha_asignacion DESC, a.archivo, cod_luna
    ) = 1
)
SELECT *, if(es_gestionable, monto_exigible, 0) AS monto_gestionable,
    if(es_medible, monto_exigible, 0) AS monto_medible,
    fecha_deuda IN (SELECT fecha_trandeuda FROM calendario) AS con_calendario,
    if(fecha_proceso IN (SELECT fecha_asignacion FROM calendario), 'APERTURA', 'SUBSIGUIENTE') AS tipo_activacion,
    'ACTIVA' AS estado_deuda,
    row_number() OVER (PARTITION BY cod_cuenta ORDER BY fecha_deuda, creado_el, nro_documento, archivo)
        AS secuencia_activacion
FROM held
