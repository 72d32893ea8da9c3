-- Each client's group, by following links until no smaller client can be reached.
WITH RECURSIVE marks AS (
    SELECT cod_luna, 'account ' || cuenta AS mark FROM asignacion_raw WHERE cuenta <> ''
    UNION
    SELECT cod_luna, 'phone ' || telefono FROM asignacion_raw WHERE regexp_matches(telefono, '[1-9]')
), links AS (
    SELECT DISTINCT a.cod_luna AS one, b.cod_luna AS other FROM marks a JOIN marks b USING (mark)
), reached(origin, cod_luna) AS (
    SELECT cod_luna, cod_luna FROM asignacion_raw WHERE cod_luna IS NOT NULL
    UNION
    SELECT origin, other FROM reached JOIN links ON one = cod_luna WHERE other > origin
)
SELECT cod_luna, min(origin) AS grupo, count(*) OVER (PARTITION BY min(origin)) AS clientes_grupo
FROM reached GROUP BY cod_luna
