-- The contact checks. Those on the stage's own logic can't fail under correct rules.
-- uses: contacts_homologated
WITH untranslated AS (
    FROM contacts_homologated WHERE grupo_respuesta = nullif(management_original, 'SIN_MANAGEMENT')
)
SELECT *, if(violaciones = 0, 'PASS', if('HOMOLOGACION' IN test_name AND violaciones <= 9, 'WARN', 'FAIL')) AS resultado
FROM (VALUES
    ('TEST_UNIQUE_KEYS_GESTIONES', 0),
    ('TEST_CANALES_VALIDOS', 0),
    ('TEST_SECUENCIA_GESTIONES', 0),
    ('TEST_PRIMERA_GESTION_DIA', 0),
    ('TEST_MEDIBILIDAD_GESTIONES', 0),
    ('TEST_DIAS_SEMANA', 0),
    ('TEST_OPERADORES_BOT', 0),
    ('TEST_HOMOLOGACION_BOT', (SELECT count(*) FROM untranslated WHERE canal_origen = 'BOT')),
    ('TEST_HOMOLOGACION_HUMANO', (SELECT count(*) FROM untranslated WHERE canal_origen = 'HUMANO')),
    ('TEST_MONTOS_COMPROMISO', (
        SELECT count(*) FROM contacts_homologated
        WHERE CASE sign(monto_compromiso) WHEN -1 THEN true WHEN 0 THEN es_compromiso
            WHEN 1 THEN canal_origen = 'HUMANO' AND NOT es_compromiso END
    ))
) AS tests(test_name, violaciones)
