-- Each call per portfolio, with the best call of the day and the client's figures for the whole month.
-- uses: contacts_unified, contact_portfolio_context
WITH contacts AS (
    SELECT *, date_trunc('month', fecha_gestion)::DATE AS mes, row_number() OVER (
        PARTITION BY cod_luna, archivo_cartera, fecha_gestion, canal_origen
        ORDER BY weight_original DESC, monto_compromiso DESC, secuencia_gestion
    ) = 1 AS is_best
    FROM contacts_unified JOIN contact_portfolio_context USING (cod_luna, fecha_gestion)
), months AS (
    SELECT cod_luna, archivo_cartera, canal_origen, mes, count(*) AS calls, count(*) FILTER (es_compromiso) AS promises,
        count(*) FILTER (es_contacto_efectivo) AS reached, ifnull(sum(monto_compromiso), 0) AS promised,
        count(DISTINCT fecha_gestion) AS call_days, ifnull(sum(weight_original) FILTER (is_best), 0) AS points
    FROM contacts GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY archivo_cartera, canal_origen, mes ORDER BY points DESC, call_days DESC, cod_luna
    ) AS place
    FROM months
)
SELECT cod_luna, archivo_cartera, fecha_gestion, canal_origen, secuencia_gestion, timestamp_gestion, operador_final,
    grupo_respuesta, nivel_1, nivel_2, es_contacto_efectivo, es_compromiso, monto_compromiso, fecha_compromiso,
    weight_original, es_primera_gestion_dia, tipo_cartera, fecha_vencimiento_cliente, categoria_vencimiento,
    ciclica_vencimiento, segmento_gestion, zona_geografica, tiene_asignacion, tiene_deuda, es_gestion_medible,
    tipo_medibilidad, is_best AND canal_origen = 'BOT' AS es_mejor_gestion_bot_dia,
    is_best AND canal_origen = 'HUMANO' AS es_mejor_gestion_humano_dia, calls AS gestiones_mes_canal,
    promises AS compromisos_mes_canal, reached AS contactos_efectivos_mes_canal,
    promised AS monto_compromisos_mes_canal,
    call_days AS dias_gestionado_canal_mes,
    ((20000 * (reached + promises) + calls) // (2 * calls)) / 100 AS tasa_efectividad_canal_mes,
    sum(if(is_best, ifnull(weight_original, 0), 0)) OVER (
        PARTITION BY cod_luna, archivo_cartera, canal_origen, mes ORDER BY fecha_gestion
    )::DOUBLE AS weight_acumulado_mes_canal,
    place AS ranking_cliente_canal_mes, dayname(fecha_gestion) AS dia_semana,
    strftime(fecha_gestion, '%U')::BIGINT - strftime(mes, '%U')::BIGINT + 1 AS semana_mes,
    isodow(fecha_gestion) > 5 AS es_fin_semana
FROM contacts JOIN ranked USING (cod_luna, archivo_cartera, canal_origen, mes)
