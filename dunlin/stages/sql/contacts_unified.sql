-- The calls of both channels with their outcome labels.
-- uses: usable_calls
SELECT cod_luna, fecha_gestion, canal_origen, secuencia_gestion, timestamp_gestion,
    if(canal_origen = 'BOT', 'VOICEBOT', ifnull(nombre_agente, 'AGENTE_HUMANO')) AS operador_final,
    if(es_compromiso, 'COMPROMISO', if(management <> '', 'CONTACTO', 'GESTION')) AS grupo_respuesta,
    ifnull(management, 'SIN_MANAGEMENT') AS nivel_1, ifnull(sub_management, 'SIN_SUB_MANAGEMENT') AS nivel_2,
    ifnull(management, '') <> '' AS es_contacto_efectivo, es_compromiso, monto_compromiso,
    promised_day AS fecha_compromiso, weight AS weight_original,
    row_number() OVER (PARTITION BY cod_luna, fecha_gestion ORDER BY timestamp_gestion, canal_origen, secuencia_gestion)
        = 1 AS es_primera_gestion_dia
FROM usable_calls
