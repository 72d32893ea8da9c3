-- The rows and control totals that last week's reports must have, counted straight from the staged rows.
-- uses: stage_debts, contacts_unified, stage_payments
WITH debts AS (FROM stage_debts WHERE fecha_proceso BETWEEN '2026-02-21' AND '2026-02-28'),
calls AS (FROM contacts_unified WHERE fecha_gestion BETWEEN '2026-02-21' AND '2026-02-28'),
paid AS (
    SELECT *, dias_entre_gestion_y_pago AS lag FROM stage_payments WHERE fecha_pago BETWEEN '2026-02-21' AND '2026-02-28'
), totals(reporte, filas, total_control) AS (
    SELECT 'debt_daily_dashboard', count(DISTINCT fecha_proceso), count(*) FROM debts
    UNION ALL SELECT 'debt_calendar_matches', count(DISTINCT (fecha_deuda, fecha_trandeuda)), count(*) FROM debts
    UNION ALL SELECT 'contact_channel_daily', count(DISTINCT (fecha_gestion, canal_origen)), count(*) FROM calls
    UNION ALL SELECT 'operator_ranking', count(DISTINCT (fecha_gestion, operador_final)), count(*)
    FROM calls WHERE canal_origen = 'HUMANO'
    UNION ALL SELECT 'contact_effectiveness_breakdown',
        count(DISTINCT canal_origen) + count(DISTINCT (canal_origen, operador_final))
        + count(DISTINCT (canal_origen, grupo_respuesta)) + count(DISTINCT (canal_origen, dayname(fecha_gestion))),
        4 * count(*)
    FROM calls
    UNION ALL SELECT 'payment_portfolio_effectiveness', count(DISTINCT (cartera, categoria_vencimiento)), count(*)
    FROM paid
    UNION ALL SELECT 'payment_lag_distribution', count(DISTINCT [lag > 0, lag > 3, lag > 7, lag > 15, lag > 30]), count(*)
    FROM paid
    UNION ALL SELECT 'operator_collections', count(DISTINCT (canal_atribuido, operador_atribuido)), count(*)
    FROM paid WHERE tiene_gestion_previa
)
SELECT reporte, DATE '2026-02-21' AS fecha_inicio, DATE '2026-02-28' AS fecha_fin, filas, total_control FROM totals
