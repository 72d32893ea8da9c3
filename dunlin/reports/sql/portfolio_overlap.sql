-- Clients shared by portfolios that were in force together, from all pairs of each client's files.
-- uses: stage_assignments
WITH cases AS (
    SELECT cod_luna, archivo, fecha_asignacion AS opens, least(fecha_cierre, DATE '2026-02-28') AS closes,
        count(*) OVER (PARTITION BY archivo) AS clients
    FROM stage_assignments WHERE flag_cliente_unico = 1
)
SELECT a.archivo AS archivo_a, b.archivo AS archivo_b, greatest(a.opens, b.opens) AS desde,
    least(a.closes, b.closes) AS hasta, count(*) AS clientes_comunes, a.clients AS clientes_a, b.clients AS clientes_b
FROM cases a JOIN cases b USING (cod_luna)
WHERE a.archivo < b.archivo AND desde <= hasta
GROUP BY ALL
