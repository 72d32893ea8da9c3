-- The ten best-ranked clients per portfolio, channel and month.
-- uses: stage_contacts
SELECT archivo_cartera, canal_origen, date_trunc('month', fecha_gestion)::DATE AS mes,
    ranking_cliente_canal_mes AS posicion, cod_luna,
    arg_max(weight_acumulado_mes_canal, fecha_gestion)::BIGINT AS weight_mes,
    dias_gestionado_canal_mes AS dias_gestionado,
    gestiones_mes_canal AS gestiones, compromisos_mes_canal AS compromisos
FROM stage_contacts WHERE ranking_cliente_canal_mes <= 10 GROUP BY ALL
