-- The calendar's derived fields, with business days counted one by one.
WITH entered AS (
    SELECT *, DATE '2026-02-28' AS today, coalesce(fecha_cierre, fecha_cierre_planificada) AS ends FROM calendario
), spans AS (
    SELECT archivo, 'work' AS span, fecha_asignacion AS x, coalesce(ends, fecha_asignacion + 42) AS y FROM entered
    UNION ALL SELECT archivo, 'left', today, ends FROM entered
    UNION ALL SELECT archivo, 'real', fecha_asignacion, fecha_cierre FROM entered
), counted AS (
    SELECT archivo,
        sum(is_workday) FILTER (span = 'work')::BIGINT AS work_days,
        sum(is_workday) FILTER (span = 'left')::BIGINT AS left_days,
        sum(is_workday) FILTER (span = 'real')::BIGINT AS real_days
    FROM (
        SELECT archivo, span, (isodow(least(x, y) + unnest(range(abs(y - x) + 1))::INT) <= 5)::INT AS is_workday
        FROM spans WHERE y IS NOT NULL
    )
    GROUP BY ALL
)
SELECT archivo, fecha_asignacion, work_days AS dias_gestion,
    if(fecha_cierre <= today, 0, coalesce(left_days, -1)) AS dias_para_cierre,
    real_days AS duracion_campana_dias_habiles,
    coalesce(fecha_cierre > today, true) AS es_cartera_abierta,
    year(fecha_asignacion) AS anno_asignacion, month(fecha_asignacion) AS mes_asignacion,
    strftime(fecha_asignacion, '%Y-%m') AS periodo_asignacion,
    strftime(fecha_asignacion, '%U')::BIGINT AS semana_asignacion,
    dayofweek(fecha_asignacion) + 1 AS dia_semana_asignacion, isodow(fecha_asignacion) <= 5 AS es_dia_habil,
    cant_cod_luna_unique / nullif(cantcuenta, 0) AS densidad_clientes,
    CASE WHEN vencimiento < 1 OR vencimiento > 31 THEN 'INVALIDO' WHEN vencimiento <= 5 THEN 'INICIO_MES'
        WHEN vencimiento <= 15 THEN 'MEDIO_MES' WHEN vencimiento <= 25 THEN 'FINAL_MES' ELSE 'CIERRE_MES'
    END AS rango_vencimiento,
    CASE WHEN 'TEMPRANA' IN upper(archivo) THEN 'TEMPRANA' WHEN 'CF_ANN' IN upper(archivo) THEN 'CUOTA_FRACCION'
        WHEN 'AN' IN upper(archivo) THEN 'ALTAS' ELSE 'OTRAS'
    END AS tipo_cartera,
    CASE WHEN fecha_cierre <= today THEN 'CERRADA' WHEN ends IS NULL THEN 'PENDIENTE_FECHA_CIERRE'
        WHEN ends <= today THEN 'VENCIDA' WHEN ends <= today + 5 THEN 'PROXIMA_A_CERRAR' ELSE 'ACTIVA'
    END AS estado_cartera
FROM entered JOIN counted USING (archivo)
