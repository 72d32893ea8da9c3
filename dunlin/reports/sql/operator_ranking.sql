-- Each day's agents by their share of effective calls.
-- uses: contacts_unified
SELECT *, row_number() OVER (
    PARTITION BY fecha_gestion ORDER BY efectividad DESC, total_gestiones DESC, operador_final
) AS posicion
FROM (
    SELECT fecha_gestion, operador_final, count(*) AS total_gestiones,
        count(*) FILTER (es_contacto_efectivo) AS contactos_efectivos, count(*) FILTER (es_compromiso) AS compromisos,
        round(ifnull(sum(monto_compromiso), 0), 2) AS monto_compromisos,
        ((20000 * contactos_efectivos + total_gestiones) // (2 * total_gestiones)) / 100 AS efectividad
    FROM contacts_unified WHERE canal_origen = 'HUMANO' GROUP BY 1, 2
)
