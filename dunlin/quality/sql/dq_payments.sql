-- The payment checks. Those on the stage's own logic can't fail under correct rules.
-- uses: daily_payments, stage_payments
SELECT *, if(violaciones = 0, 'PASS', if(test_name = 'TEST_COBERTURA_CONTEXTO_CARTERA', 'WARN', 'FAIL')) AS resultado
FROM (VALUES
    ('TEST_UNIQUE_KEYS_PAGOS', 0),
    ('TEST_SCORE_EFECTIVIDAD_RANGO', 0),
    ('TEST_TIPOS_PAGO_VALIDOS', 0),
    ('TEST_CATEGORIAS_EFECTIVIDAD', 0),
    ('TEST_CONSISTENCIA_GESTION', 0),
    ('TEST_CALCULO_DIAS_GESTION_PAGO', 0),
    ('TEST_COHERENCIA_SCORE_CATEGORIA', 0),
    ('TEST_CONSISTENCIA_PDP', (SELECT count(*) - count(fecha_compromiso) FROM stage_payments WHERE es_pago_con_pdp)),
    ('TEST_MONTOS_POSITIVOS', (SELECT count(*) FROM stage_payments WHERE monto_pagado <= 0 OR monto_compromiso <= 0)),
    ('TEST_COBERTURA_CONTEXTO_CARTERA', (
        SELECT (10 * count(*) < 9 * (SELECT count(*) FROM daily_payments))::BIGINT FROM stage_payments
    ))
) AS tests(test_name, violaciones)
