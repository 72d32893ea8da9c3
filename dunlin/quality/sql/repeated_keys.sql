-- Merge keys on more than one raw row.
SELECT tabla, clave_1, clave_2, clave_3, count(*) AS filas, count(DISTINCT content) AS versiones
FROM (
    SELECT 'asignacion_raw', cod_luna, cuenta, archivo,
        [cliente, telefono, negocio, tramo_gestion, zona, min_vto::VARCHAR, fraccionamiento], NULL
    FROM asignacion_raw
    UNION ALL
    SELECT 'tran_deuda_raw', cod_cuenta, nro_documento, archivo, NULL, monto_exigible FROM tran_deuda_raw
    UNION ALL
    SELECT 'pagos_raw', nro_documento, strftime(fecha_pago AT TIME ZONE 'UTC', '%Y-%m-%d'), '', NULL, monto_cancelado
    FROM pagos_raw
) AS delivered(tabla, clave_1, clave_2, clave_3, texts, amount), LATERAL (SELECT (texts, amount) AS content)
WHERE clave_1 || clave_2 || clave_3 IS NOT NULL
GROUP BY ALL HAVING filas > 1
