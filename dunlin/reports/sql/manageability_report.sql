-- Cases with their debts and calls, by portfolio type, due category and measurability.
-- uses: case_activity
SELECT tipo_cartera, categoria_vencimiento, ifnull(measurable, false) AS es_medible, count(*) AS clientes_asignados,
    count(measurable) AS clientes_con_deuda, ifnull(sum(calls), 0)::BIGINT AS gestiones_medibles,
    ifnull(sum(amount), 0) AS monto_medible
FROM case_activity GROUP BY ALL
