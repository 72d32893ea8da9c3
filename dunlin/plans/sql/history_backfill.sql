-- What each date holds after loading the history, where no date sees input that came after it.
-- uses: history_days, stage_assignments, dated_listings, contacts_unified, daily_payments
WITH assigned AS (FROM stage_assignments WHERE fecha_asignacion IN (FROM history_days)), listed AS (
    FROM dated_listings WHERE is_complete AND fecha_deuda IS NOT NULL AND fecha_proceso IN (FROM history_days)
), staged(stage_name, fecha, client, amount) AS (
    SELECT 'ASIGNACION', fecha_asignacion, cod_luna, 0::DOUBLE FROM assigned
    UNION ALL
    SELECT 'DEUDAS', fecha_proceso, cod_cuenta, monto_exigible FROM listed
    QUALIFY row_number() OVER (
        PARTITION BY cod_cuenta, nro_documento, archivo, fecha_deuda ORDER BY creado_el DESC, monto_exigible DESC
    ) = 1
    UNION ALL
    SELECT 'GESTIONES', fecha_gestion, c.cod_luna::VARCHAR, monto_compromiso
    FROM contacts_unified c LEFT JOIN (FROM assigned WHERE flag_cliente_unico = 1) a ON a.cod_luna = c.cod_luna::VARCHAR
        AND fecha_gestion BETWEEN fecha_asignacion AND ifnull(fecha_cierre, 'infinity'::DATE)
    UNION ALL
    SELECT 'PAGOS', fecha_pago, cod_luna, monto_pagado
    FROM daily_payments JOIN listed USING (nro_documento) JOIN assigned a USING (cod_cuenta)
    WHERE fecha_proceso <= fecha_pago AND fecha_asignacion <= fecha_pago
    QUALIFY row_number() OVER (
        PARTITION BY nro_documento, fecha_pago ORDER BY fecha_asignacion DESC, a.archivo, cod_luna
    ) = 1
)
SELECT fecha, stage_name, count(client) AS registros, count(DISTINCT client) AS clientes,
    ifnull(sum(amount), 0) AS monto
FROM (SELECT fecha, unnest(['ASIGNACION', 'DEUDAS', 'GESTIONES', 'PAGOS']) AS stage_name FROM history_days)
LEFT JOIN staged USING (fecha, stage_name)
GROUP BY ALL
