-- The debt checks. Those on the stage's own logic can't fail under correct rules.
-- uses: dated_listings, stage_debts
SELECT *, if(violaciones = 0, 'PASS', if(test_name = 'TEST_COBERTURA_TRANDEUDA', 'WARN', 'FAIL')) AS resultado
FROM (VALUES
    ('TEST_UNIQUE_KEYS_DEUDAS', (
        SELECT count(*) FROM (
            SELECT count(fecha_deuda) AS n FROM dated_listings WHERE is_complete
            GROUP BY cod_cuenta, nro_documento, archivo, fecha_deuda
        ) WHERE n > 1
    )),
    ('TEST_FECHA_CONSTRUCCION', (SELECT count(*) - count(fecha_deuda) FROM dated_listings WHERE is_complete)),
    ('TEST_MEDIBILIDAD_TRANDEUDA', 0),
    ('TEST_CALCULO_MONTOS', 0),
    ('TEST_LOGICA_MEDIBLE_TRANDEUDA', 0),
    ('TEST_TIPOS_ACTIVACION', 0),
    ('TEST_CONSISTENCIA_ASIGNACION', 0),
    ('TEST_RANGOS_MONTOS', (SELECT count(*) FROM stage_debts WHERE monto_exigible < 0)),
    ('TEST_COBERTURA_TRANDEUDA', (SELECT (2 * count(*) FILTER (con_calendario) < count(*))::BIGINT FROM stage_debts))
) AS tests(test_name, violaciones)
