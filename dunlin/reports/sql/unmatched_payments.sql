-- The daily payments that aren't traced to a portfolio.
-- uses: daily_payments, payment_context, stage_debts, stage_assignments
SELECT *,
    CASE WHEN nro_documento NOT IN (SELECT nro_documento FROM stage_debts) THEN 'SIN_DEUDA'
        WHEN nro_documento NOT IN (SELECT nro_documento FROM stage_debts SEMI JOIN stage_assignments USING (cod_cuenta))
            THEN 'SIN_ASIGNACION'
        ELSE 'ANTES_DE_ASIGNACION' END AS motivo
FROM daily_payments ANTI JOIN payment_context USING (nro_documento, fecha_pago)
