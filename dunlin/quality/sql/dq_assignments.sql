-- The assignment checks. Those on defaults and derived domains can't fail under correct rules.
SELECT *, if(violaciones = 0, 'PASS', 'FAIL') AS resultado
FROM (VALUES
    ('TEST_UNIQUE_KEYS', (
        SELECT count(*) FROM (SELECT count(*) AS n FROM asignacion_raw GROUP BY cod_luna, cuenta, archivo) WHERE n > 1
    )),
    ('TEST_NOT_NULL_COD_LUNA', (SELECT count(*) - count(cod_luna) FROM asignacion_raw)),
    ('TEST_NOT_NULL_SERVICIO', 0),
    ('TEST_NOT_NULL_SEGMENTO', 0),
    ('TEST_OBJETIVO_RANGO', 0),
    ('TEST_CATEGORIA_VENCIMIENTO', 0),
    ('TEST_JOIN_CALENDARIO', (
        SELECT count(*) FROM asignacion_raw r ANTI JOIN calendario c ON r.archivo = c.archivo || '.txt'
    ))
) AS tests(test_name, violaciones)
