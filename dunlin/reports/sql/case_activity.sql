-- Each client in each portfolio, with the totals of its debts and calls.
-- uses: stage_assignments, stage_debts, stage_contacts
SELECT *
FROM (FROM stage_assignments WHERE flag_cliente_unico = 1)
LEFT JOIN (
    SELECT cod_luna, archivo_cartera AS archivo, bool_or(es_medible) AS measurable, sum(monto_medible) AS amount
    FROM stage_debts GROUP BY 1, 2
) USING (cod_luna, archivo)
LEFT JOIN (
    SELECT cod_luna::VARCHAR AS cod_luna, archivo_cartera AS archivo, count(*) FILTER (es_gestion_medible) AS calls,
        bool_or(es_contacto_efectivo) AS reached, bool_or(es_compromiso) AS promised
    FROM stage_contacts GROUP BY 1, 2
) USING (cod_luna, archivo)
