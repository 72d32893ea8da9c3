-- The calendar by portfolio type, by due range, by state and in total.
-- uses: calendar_derive
SELECT CASE WHEN tipo_cartera IS NOT NULL THEN 'TIPO' WHEN rango_vencimiento IS NOT NULL THEN 'RANGO'
        WHEN estado_cartera IS NOT NULL THEN 'ESTADO' ELSE 'TOTAL' END AS dimension,
    coalesce(tipo_cartera, rango_vencimiento, estado_cartera, 'TOTAL') AS valor, count(*) AS archivos,
    ((20000 * count(*) + max(files)) // (2 * max(files))) / 100 AS porcentaje,
    sum(cant_cod_luna_unique)::BIGINT AS total_clientes, sum(cantcuenta)::BIGINT AS total_cuentas,
    count(*) FILTER (es_cartera_abierta) AS carteras_abiertas, avg(densidad_clientes) AS densidad_promedio,
    avg(dias_gestion) AS dias_gestion_promedio, avg(dias_para_cierre) AS dias_para_cierre_promedio,
    avg(vencimiento) AS vencimiento_promedio, min(fecha_asignacion) AS primera_asignacion,
    max(fecha_asignacion) AS ultima_asignacion, count(DISTINCT periodo_asignacion) AS meses_cubiertos
FROM calendar_derive JOIN (SELECT *, count(*) OVER () AS files FROM calendario) USING (archivo, fecha_asignacion)
GROUP BY GROUPING SETS ((tipo_cartera), (rango_vencimiento), (estado_cartera), ())
HAVING count(*) > 0
