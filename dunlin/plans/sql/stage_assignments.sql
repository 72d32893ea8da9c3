-- The first delivered version of every client, account and portfolio file, classified.
WITH kept AS (
    SELECT r.* EXCLUDE (archivo), c.archivo, c.fecha_asignacion, c.fecha_cierre, c.fecha_trandeuda,
        min_vto - DATE '2026-02-28' AS days_ahead
    FROM asignacion_raw r JOIN calendario c ON r.archivo = c.archivo || '.txt'
    WHERE cod_luna IS NOT NULL AND cuenta IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cod_luna, cuenta, c.archivo
        ORDER BY creado_el, cliente, telefono, negocio, tramo_gestion, zona, min_vto, fraccionamiento
    ) = 1
)
SELECT cod_luna, cuenta AS cod_cuenta, archivo, cliente, telefono,
    ifnull(negocio, 'SIN_SERVICIO') AS servicio, ifnull(tramo_gestion, 'SIN_SEGMENTO') AS segmento_gestion,
    ifnull(zona, 'SIN_ZONA') AS zona_geografica, ifnull(min_vto, DATE '1900-01-01') AS fecha_vencimiento,
    fecha_asignacion, fecha_cierre, fecha_trandeuda,
    CASE WHEN days_ahead IS NULL THEN 'SIN_VENCIMIENTO' WHEN days_ahead <= 0 THEN 'VENCIDO'
        WHEN days_ahead <= 30 THEN 'POR_VENCER_30D' WHEN days_ahead <= 60 THEN 'POR_VENCER_60D'
        WHEN days_ahead <= 90 THEN 'POR_VENCER_90D' ELSE 'VIGENTE_MAS_90D'
    END AS categoria_vencimiento,
    CASE WHEN 'TEMPRANA' IN upper(archivo) THEN 'TEMPRANA' WHEN 'CF_ANN' IN upper(archivo) THEN 'CUOTA_FRACCIONAMIENTO'
        WHEN 'AN' IN upper(archivo) THEN 'ALTAS_NUEVAS' ELSE 'OTRAS'
    END AS tipo_cartera,
    (CASE tramo_gestion WHEN 'AL VCTO' THEN 0.15 WHEN 'ENTRE 4 Y 15D' THEN 0.25 ELSE 0.2 END)::DOUBLE
        AS objetivo_recupero,
    if(fraccionamiento = 'SI', 'FRACCIONADO', 'NORMAL') AS tipo_fraccionamiento, 'ACTIVO' AS estado_cartera,
    row_number() OVER (PARTITION BY cod_luna, archivo ORDER BY creado_el, cuenta) AS flag_cliente_unico
FROM kept
