-- Each channel's calls by operator, by response group, by weekday and in total.
-- uses: contacts_unified
SELECT canal_origen, dimension, valor, count(*) AS total_gestiones,
    count(*) FILTER (es_contacto_efectivo) AS contactos_efectivos, count(*) FILTER (es_compromiso) AS compromisos,
    round(ifnull(sum(monto_compromiso), 0), 2) AS monto_compromisos,
    ((20000 * contactos_efectivos + total_gestiones) // (2 * total_gestiones)) / 100 AS pct_efectividad,
    ((20000 * compromisos + contactos_efectivos) // nullif(2 * contactos_efectivos, 0)) / 100 AS pct_conversion
FROM (
    SELECT *, unnest(['OPERADOR', 'RESPUESTA', 'DIA_SEMANA', 'TOTAL']) AS dimension,
        unnest([operador_final, grupo_respuesta, dayname(fecha_gestion), 'TOTAL']) AS valor
    FROM contacts_unified
)
GROUP BY 1, 2, 3
