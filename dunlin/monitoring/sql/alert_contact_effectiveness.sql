-- Each channel's daily share of effective calls against that of its earlier days.
-- uses: contacts_unified
WITH days AS (
    SELECT fecha_gestion, canal_origen, count(*) AS n, count(*) FILTER (es_contacto_efectivo) AS hits
    FROM contacts_unified GROUP BY ALL
)
SELECT d.fecha_gestion, d.canal_origen, d.n AS total_gestiones, d.hits / d.n AS efectividad,
    sum(e.hits) / sum(e.n) AS efectividad_historica,
    ifnull(10 * abs(d.hits * sum(e.n) - sum(e.hits) * d.n) > 3 * sum(e.hits) * d.n, false) AS alerta
FROM days d LEFT JOIN days e ON e.canal_origen = d.canal_origen AND e.fecha_gestion < d.fecha_gestion
GROUP BY 1, 2, 3, d.hits
