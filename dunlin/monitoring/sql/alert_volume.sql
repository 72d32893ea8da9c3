-- Rows per stage and day against the mean of the earlier days.
-- uses: stage_assignments, stage_debts, stage_contacts, stage_payments
WITH volumes(stage_name, fecha, registros) AS (
    SELECT 'ASIGNACION', fecha_asignacion, count(*) FROM stage_assignments GROUP BY 2
    UNION ALL SELECT 'DEUDAS', fecha_proceso, count(*) FROM stage_debts GROUP BY 2
    UNION ALL SELECT 'GESTIONES', fecha_gestion, count(*) FROM stage_contacts GROUP BY 2
    UNION ALL SELECT 'PAGOS', fecha_pago, count(*) FROM stage_payments GROUP BY 2
)
SELECT v.*, avg(e.registros) AS promedio_historico,
    100 * (v.registros - promedio_historico) / promedio_historico AS variacion_pct,
    ifnull(2 * abs(v.registros * count(e.registros) - sum(e.registros)) > sum(e.registros), false) AS alerta
FROM volumes v LEFT JOIN volumes e ON e.stage_name = v.stage_name AND e.fecha < v.fecha
GROUP BY 1, 2, 3
