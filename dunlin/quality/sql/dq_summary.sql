-- All checks, totalled per stage and overall.
-- uses: dq_assignments, dq_debts, dq_contacts, dq_payments
WITH results AS (
    SELECT 'ASIGNACION' AS stage, * FROM dq_assignments
    UNION ALL SELECT 'DEUDAS', * FROM dq_debts
    UNION ALL SELECT 'GESTIONES', * FROM dq_contacts
    UNION ALL SELECT 'PAGOS', * FROM dq_payments
)
SELECT ifnull(stage, 'TOTAL') AS stage_name, count(*) AS total_tests,
    count(*) FILTER (resultado = 'PASS') AS tests_passed, count(*) FILTER (resultado = 'WARN') AS tests_warnings,
    count(*) FILTER (resultado = 'FAIL') AS tests_failed, sum(violaciones)::BIGINT AS violaciones,
    ((20000 * tests_passed + total_tests) // (2 * total_tests)) / 100 AS success_rate,
    success_rate < 95 AS alerta_calidad
FROM results GROUP BY ROLLUP (stage)
