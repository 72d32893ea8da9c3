-- Assigned accounts none of whose debts is measurable.
-- uses: stage_debts
SELECT cod_cuenta, archivo_cartera, min(cod_luna) AS cod_luna, fecha_trandeuda, min(fecha_deuda) AS primera_deuda,
    max(fecha_deuda) AS ultima_deuda, count(DISTINCT nro_documento) AS documentos, max(monto_exigible) AS monto_maximo,
    if(fecha_trandeuda IN (SELECT fecha_deuda FROM stage_debts), 'CUENTA_AUSENTE', 'SIN_ARCHIVO') AS motivo
FROM stage_debts WHERE es_gestionable
GROUP BY cod_cuenta, archivo_cartera, fecha_trandeuda HAVING NOT bool_or(es_medible)
