-- Each call's outcome and operator as the mapping tables translate them.
-- uses: usable_calls
WITH calls AS (SELECT *, ifnull(management, 'SIN_MANAGEMENT') AS outcome FROM usable_calls), matches AS (
    SELECT canal_origen, feed_position, contactabilidad_homologada AS response, es_pdp_homologado = 1 AS promise
    FROM calls JOIN homologa_bot ON canal_origen = 'BOT' AND bot_management = outcome
        AND bot_sub_management = ifnull(sub_management, '') AND bot_compromiso = ifnull(compromiso, '')
    UNION ALL
    SELECT canal_origen, feed_position, contactabilidad, upper(pdp) = 'SI'
    FROM calls JOIN homologa_humano h ON canal_origen = 'HUMANO' AND h.management = outcome
), meanings AS (
    SELECT canal_origen, feed_position, min(response) AS response, bool_or(promise) AS promise FROM matches GROUP BY ALL
)
SELECT cod_luna, fecha_gestion, canal_origen, secuencia_gestion, outcome AS management_original,
    ifnull(response, outcome) AS grupo_respuesta, response IS NOT NULL AS es_homologada,
    ifnull(promise, false) AS es_compromiso, 'EFECTIVO' IN upper(outcome) AS es_contacto_efectivo,
    if(canal_origen = 'BOT', 'SISTEMA_BOT', ifnull(nombre_agente, 'SIN_AGENTE')) AS operador_final,
    canal_origen = 'BOT' OR EXISTS (FROM homologa_usuario WHERE usuario = nombre_agente) AS operador_conocido,
    monto_compromiso
FROM calls LEFT JOIN meanings USING (canal_origen, feed_position)
