-- The staged contacts per day and channel.
-- uses: stage_contacts
SELECT fecha_gestion, canal_origen, count(*) AS total_gestiones, count(DISTINCT cod_luna) AS clientes_unicos,
    count(*) FILTER (es_mejor_gestion_bot_dia OR es_mejor_gestion_humano_dia) AS mejores_gestiones,
    avg(weight_original) AS weight_promedio, count(*) FILTER (es_compromiso) AS total_compromisos,
    count(*) FILTER (es_contacto_efectivo) AS total_contactos_efectivos,
    round(ifnull(sum(monto_compromiso), 0), 2) AS monto_total_compromisos
FROM stage_contacts GROUP BY ALL
