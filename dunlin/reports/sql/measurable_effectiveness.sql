-- The calls to cases with measurable debt, on their opening day and later.
-- uses: stage_assignments, stage_debts, stage_contacts
WITH cases AS (
    SELECT *, count(*) OVER (PARTITION BY tipo_cartera, segmento_gestion) AS casos_medibles FROM stage_assignments a
    WHERE flag_cliente_unico = 1
        AND EXISTS (FROM stage_debts d WHERE es_medible AND d.cod_luna = a.cod_luna AND d.archivo_cartera = a.archivo)
)
SELECT a.tipo_cartera, a.segmento_gestion, canal_origen,
    if(fecha_gestion = fecha_asignacion, 'APERTURA', 'SUBSIGUIENTE') AS momento, casos_medibles,
    count(DISTINCT (a.cod_luna, a.archivo)) AS casos_gestionados, count(*) AS total_gestiones,
    count(*) FILTER (es_contacto_efectivo) AS contactos_efectivos, count(*) FILTER (es_compromiso) AS compromisos,
    ((20000 * contactos_efectivos + total_gestiones) // (2 * total_gestiones)) / 100 AS pct_contactabilidad,
    ((20000 * compromisos + total_gestiones) // (2 * total_gestiones)) / 100 AS pct_compromiso
FROM cases a JOIN stage_contacts c ON a.cod_luna = c.cod_luna::VARCHAR AND a.archivo = c.archivo_cartera
GROUP BY 1, 2, 3, 4, 5
