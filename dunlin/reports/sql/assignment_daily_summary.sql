-- What was assigned on each opening day.
-- uses: stage_assignments
SELECT fecha_asignacion, count(*) AS total_registros, count(DISTINCT cod_luna) AS clientes_unicos,
    count(DISTINCT cod_cuenta) AS cuentas_unicas, count(DISTINCT archivo) AS archivos_procesados,
    count(DISTINCT tipo_cartera) AS tipos_cartera, string_agg(DISTINCT archivo, ', ' ORDER BY archivo) AS archivos,
    count(*) FILTER (tipo_fraccionamiento = 'FRACCIONADO') AS fraccionados, avg(objetivo_recupero) AS objetivo_promedio
FROM stage_assignments GROUP BY ALL
