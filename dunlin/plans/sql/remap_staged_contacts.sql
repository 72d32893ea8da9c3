-- Each staged call with what its feed said and how the mapping tables translate that.
-- uses: usable_calls, contact_portfolio_context, contacts_homologated
SELECT cod_luna, archivo_cartera, fecha_gestion, canal_origen, secuencia_gestion, management AS management_original,
    sub_management AS sub_management_original, if(canal_origen = 'BOT', compromiso, n3) AS compromiso_original,
    if(canal_origen = 'BOT', 'VOICEBOT', nombre_agente) AS nombre_agente_original, grupo_respuesta AS grupo_homologado,
    es_homologada, h.es_compromiso AS es_compromiso_homologado, operador_final AS operador_homologado,
    operador_conocido, h.es_compromiso <> c.es_compromiso AS cambia_compromiso
FROM usable_calls c JOIN contacts_homologated h USING (cod_luna, fecha_gestion, canal_origen, secuencia_gestion)
JOIN contact_portfolio_context USING (cod_luna, fecha_gestion)
