-- Every staged row that belongs to a client, numbered along that client's timeline.
-- uses: stage_assignments, stage_debts, stage_contacts, stage_payments
WITH events AS (
    SELECT 1 AS kind, 'ASIGNACION' AS evento, cod_luna, fecha_asignacion AS fecha, archivo AS archivo_cartera,
        segmento_gestion AS detalle, cod_cuenta
    FROM stage_assignments
    UNION ALL BY NAME
    SELECT 2 AS kind, 'DEUDA' AS evento, cod_luna, fecha_deuda AS fecha, archivo_cartera, archivo AS detalle,
        monto_exigible AS monto, cod_cuenta, nro_documento
    FROM stage_debts WHERE cod_luna IS NOT NULL
    UNION ALL BY NAME
    SELECT 3 AS kind, 'GESTION' AS evento, cod_luna::VARCHAR AS cod_luna, fecha_gestion AS fecha, archivo_cartera,
        grupo_respuesta AS detalle, monto_compromiso AS monto, timestamp_gestion, canal_origen, secuencia_gestion
    FROM stage_contacts
    UNION ALL BY NAME
    SELECT 4 AS kind, 'PAGO' AS evento, cod_luna, fecha_pago AS fecha, id_archivo_asignacion AS archivo_cartera,
        tipo_pago AS detalle, monto_pagado AS monto, cod_cuenta, nro_documento
    FROM stage_payments
)
SELECT * EXCLUDE (kind), row_number() OVER (
    PARTITION BY cod_luna
    ORDER BY fecha, kind, timestamp_gestion, canal_origen, secuencia_gestion, archivo_cartera, cod_cuenta,
        nro_documento, detalle
) AS orden
FROM events
