-- Each client's figures through each day with calls, ranked among all clients called so far that month.
-- uses: history_days, stage_assignments, contacts_unified
WITH days AS (
    SELECT c.cod_luna, ifnull(a.archivo, 'SIN_CARTERA') AS archivo_cartera, canal_origen, fecha_gestion AS called,
        count(*) AS calls, count(*) FILTER (es_compromiso) AS promises, count(*) FILTER (es_contacto_efectivo) AS reached,
        ifnull(sum(monto_compromiso::DECIMAL(24, 6)), 0) AS promised, ifnull(max(weight_original), 0) AS points
    FROM contacts_unified c
    LEFT JOIN (FROM stage_assignments WHERE flag_cliente_unico = 1 AND fecha_asignacion IN (FROM history_days)) a
        ON a.cod_luna = c.cod_luna::VARCHAR
        AND fecha_gestion BETWEEN fecha_asignacion AND ifnull(fecha_cierre, 'infinity'::DATE)
    WHERE fecha_gestion IN (FROM history_days) GROUP BY ALL
), evenings AS (SELECT DISTINCT archivo_cartera, canal_origen, called AS fecha_gestion FROM days), standings AS (
    SELECT cod_luna, archivo_cartera, canal_origen, fecha_gestion, sum(calls)::BIGINT AS gestiones_mes_canal,
        sum(promises)::BIGINT AS compromisos_mes_canal, sum(reached)::BIGINT AS contactos_efectivos_mes_canal,
        count(*) AS dias_gestionado_canal_mes, round(sum(promised), 2)::DOUBLE AS monto_compromisos_mes_canal,
        sum(points)::DOUBLE AS weight_acumulado_mes_canal, max(called) AS last_called,
        ((20000 * sum(reached + promises) + sum(calls)) // (2 * sum(calls))) / 100 AS tasa_efectividad_canal_mes
    FROM days JOIN evenings USING (archivo_cartera, canal_origen)
    WHERE called BETWEEN date_trunc('month', fecha_gestion) AND fecha_gestion GROUP BY ALL
)
SELECT * EXCLUDE (last_called), row_number() OVER (
    PARTITION BY archivo_cartera, canal_origen, fecha_gestion
    ORDER BY weight_acumulado_mes_canal DESC, dias_gestionado_canal_mes DESC, cod_luna
) AS ranking_cliente_canal_mes
FROM standings QUALIFY last_called = fecha_gestion
