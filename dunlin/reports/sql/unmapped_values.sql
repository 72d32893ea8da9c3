-- Outcomes and agent names that the mapping tables lack.
-- uses: contacts_homologated, usable_calls
WITH calls AS (
    FROM contacts_homologated JOIN usable_calls USING (cod_luna, fecha_gestion, canal_origen, secuencia_gestion)
), gaps(tabla, valor_1, valor_2, valor_3, client, call_day) AS (
    SELECT 'homologa_bot', management_original, ifnull(sub_management, ''), ifnull(compromiso, ''), cod_luna,
        fecha_gestion
    FROM calls WHERE canal_origen = 'BOT' AND NOT es_homologada
    UNION ALL
    SELECT 'homologa_humano', management_original, '', '', cod_luna, fecha_gestion
    FROM calls WHERE canal_origen = 'HUMANO' AND NOT es_homologada
    UNION ALL
    SELECT 'homologa_usuario', operador_final, '', '', cod_luna, fecha_gestion FROM calls WHERE NOT operador_conocido
)
SELECT tabla, valor_1, valor_2, valor_3, count(*) AS gestiones, count(DISTINCT client) AS clientes,
    min(call_day) AS primera_fecha, max(call_day) AS ultima_fecha
FROM gaps GROUP BY ALL
