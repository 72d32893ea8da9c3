-- Clients called on and up to each day of every campaign.
-- uses: stage_assignments, stage_contacts
WITH campaigns AS (
    SELECT archivo, fecha_asignacion, least(fecha_cierre, DATE '2026-02-28') - fecha_asignacion + 1 AS length,
        count(DISTINCT cod_luna) AS clientes_asignados
    FROM stage_assignments GROUP BY ALL
), days AS (
    SELECT archivo, fecha_asignacion + passed::INT AS fecha, passed + 1 AS dia_campana, clientes_asignados
    FROM (SELECT *, unnest(range(length)) AS passed FROM campaigns)
), counted AS (
    SELECT days.*, count(*) FILTER (fecha_gestion = fecha) AS gestiones,
        count(DISTINCT cod_luna) FILTER (fecha_gestion = fecha) AS clientes_dia,
        count(DISTINCT cod_luna) AS clientes_acumulados
    FROM days LEFT JOIN stage_contacts ON archivo_cartera = archivo AND fecha_gestion <= fecha
    GROUP BY ALL
)
SELECT *, ((20000 * clientes_acumulados + clientes_asignados) // (2 * clientes_asignados)) / 100 AS pct_cobertura
FROM counted
