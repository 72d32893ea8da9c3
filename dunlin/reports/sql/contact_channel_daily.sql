-- Calls per day and channel.
-- uses: contacts_unified
SELECT fecha_gestion, canal_origen, count(*) AS total_gestiones, count(DISTINCT cod_luna) AS clientes_unicos,
    count(*) FILTER (es_contacto_efectivo) AS contactos_efectivos, count(*) FILTER (es_compromiso) AS compromisos,
    avg(weight_original) AS weight_promedio, avg(monto_compromiso) FILTER (es_compromiso) AS monto_promedio_compromiso,
    ((20000 * contactos_efectivos + total_gestiones) // (2 * total_gestiones)) / 100 AS pct_efectividad,
    ((20000 * compromisos + contactos_efectivos) // nullif(2 * contactos_efectivos, 0)) / 100 AS pct_conversion
FROM contacts_unified GROUP BY 1, 2
