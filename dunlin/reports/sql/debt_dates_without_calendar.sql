-- File dates on which no portfolio is measured.
-- uses: stage_debts
SELECT fecha_deuda, count(*) AS deudas_afectadas, round(ifnull(sum(monto_exigible), 0), 2) AS monto_perdido,
    string_agg(DISTINCT archivo, ', ' ORDER BY archivo) AS archivos,
    strftime(fecha_deuda, 'TRAN_DEUDA_%d%m') AS archivo_esperado
FROM stage_debts WHERE NOT con_calendario GROUP BY 1
