-- The counts behind the two coverage checks.
-- uses: stage_debts, daily_payments, payment_context
SELECT test_name, total, cubiertos, ((20000 * cubiertos + total) // nullif(2 * total, 0)) / 100 AS pct_cobertura,
    umbral::BIGINT AS umbral, if(100 * cubiertos < umbral * total, 'WARN', 'PASS') AS resultado
FROM (
    SELECT 'TEST_COBERTURA_TRANDEUDA', count(*), count(*) FILTER (con_calendario), 50 FROM stage_debts
    UNION ALL
    SELECT 'TEST_COBERTURA_CONTEXTO_CARTERA', count(*), (SELECT count(*) FROM payment_context), 90 FROM daily_payments
) AS figures(test_name, total, cubiertos, umbral)
