-- Each assignment with its account's bills in the last daily file up to today or to its portfolio's close.
-- uses: stage_assignments, stage_debts
WITH listings AS (
    SELECT cod_cuenta, nro_documento, fecha_deuda AS fecha_saldo, monto_exigible FROM stage_debts
    WHERE regexp_matches(archivo, 'TRAN_DEUDA_[0-9]{4}')
    QUALIFY row_number() OVER (PARTITION BY cod_cuenta, nro_documento, fecha_deuda ORDER BY -secuencia_activacion) = 1
), dated AS (
    SELECT cod_luna, cod_cuenta, archivo, if(fecha_cierre <= DATE '2026-02-28', 'CERRADO', 'ACTIVO') AS estado_cartera,
        (SELECT max(l.fecha_saldo) FROM listings l WHERE l.fecha_saldo <= least(a.fecha_cierre, DATE '2026-02-28'))
            AS fecha_saldo
    FROM stage_assignments a
)
SELECT cod_luna, cod_cuenta, archivo, estado_cartera, fecha_saldo, count(nro_documento) AS documentos,
    if(fecha_saldo IS NULL, NULL, round(ifnull(sum(monto_exigible), 0), 2)) AS saldo_dia
FROM dated LEFT JOIN listings USING (cod_cuenta, fecha_saldo) GROUP BY 1, 2, 3, 4, 5
