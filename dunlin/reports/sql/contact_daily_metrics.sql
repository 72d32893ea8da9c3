-- What the staged contacts hold for each day.
-- uses: stage_contacts
SELECT fecha_gestion, count(*) AS total_gestiones,
    count(DISTINCT (cod_luna, canal_origen, secuencia_gestion)) AS llamadas,
    count(DISTINCT cod_luna) AS clientes_gestionados,
    count(DISTINCT cod_luna) FILTER (canal_origen = 'BOT') AS clientes_bot,
    count(DISTINCT cod_luna) FILTER (canal_origen = 'HUMANO') AS clientes_humano,
    clientes_bot + clientes_humano - clientes_gestionados AS clientes_ambos,
    count(*) FILTER (es_gestion_medible) AS gestiones_medibles,
    count(*) FILTER (NOT tiene_asignacion) AS gestiones_sin_cartera,
    count(*) FILTER (es_primera_gestion_dia) AS primeras_gestiones,
    count(*) FILTER (es_mejor_gestion_bot_dia OR es_mejor_gestion_humano_dia) AS mejores_gestiones,
    count(DISTINCT archivo_cartera) AS carteras_distintas
FROM stage_contacts GROUP BY 1
