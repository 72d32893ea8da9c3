-- Each daily payment with the latest assignment of any account that its bill was listed under.
-- uses: daily_payments, stage_debts, stage_assignments
SELECT nro_documento, fecha_pago, monto_pagado, cod_luna, cod_cuenta, archivo AS id_archivo_asignacion,
    tipo_cartera AS cartera, servicio, fecha_vencimiento AS vencimiento, categoria_vencimiento,
    fecha_asignacion AS fecha_ultima_asignacion
FROM daily_payments
JOIN (SELECT DISTINCT nro_documento, cod_cuenta FROM stage_debts) USING (nro_documento)
JOIN stage_assignments USING (cod_cuenta)
WHERE fecha_asignacion <= fecha_pago
QUALIFY row_number() OVER (
    PARTITION BY nro_documento, fecha_pago ORDER BY fecha_asignacion DESC, archivo, cod_luna, cod_cuenta
) = 1
