-- Calls and promises per channel and hour of the day.
-- uses: contacts_unified
SELECT canal_origen, hour(timestamp_gestion) AS hora, count(*) AS total_gestiones,
    count(*) FILTER (es_compromiso) AS compromisos, avg(monto_compromiso) FILTER (es_compromiso) AS monto_promedio
FROM contacts_unified GROUP BY ALL
