-- Mean indicators and control totals per portfolio type and month.
-- uses: kpi_due_buckets
SELECT cartera, anio, mes, avg(COLUMNS('^(contactabilidad|conversion|efectividad|intensidad)$')) AS '\1_promedio',
    sum(total_gestiones)::BIGINT AS total_gestiones, sum(total_compromisos)::BIGINT AS total_compromisos,
    count(DISTINCT vencimiento) AS vencimientos_disponibles, count(DISTINCT dia_calendario) AS dias_cubiertos,
    max(dia_calendario) AS ultima_fecha
FROM kpi_due_buckets GROUP BY ALL
