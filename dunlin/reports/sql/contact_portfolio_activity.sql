-- The staged contacts per portfolio and channel.
-- uses: stage_contacts
SELECT archivo_cartera, tipo_cartera, canal_origen, count(*) AS total_gestiones,
    count(*) FILTER (es_contacto_efectivo) AS contactos_efectivos, count(*) FILTER (es_compromiso) AS compromisos,
    count(DISTINCT cod_luna) AS clientes, round(ifnull(sum(monto_compromiso), 0), 2) AS monto_compromisos,
    avg(weight_original) AS weight_promedio, min(fecha_gestion) AS primera_fecha, max(fecha_gestion) AS ultima_fecha,
    ((20000 * contactos_efectivos + total_gestiones) // (2 * total_gestiones)) / 100 AS pct_efectividad
FROM stage_contacts GROUP BY 1, 2, 3
