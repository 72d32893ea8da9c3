-- The first ten calls of the process date, with the files that open that day.
-- uses: contacts_unified
SELECT posicion, ifnull(archivo, 'SIN_CARTERA') AS archivo_cartera, cod_luna, canal_origen, timestamp_gestion, nivel_1,
    weight_original
FROM (
    SELECT *, row_number() OVER (ORDER BY timestamp_gestion, canal_origen, cod_luna, secuencia_gestion) AS posicion
    FROM contacts_unified WHERE fecha_gestion = DATE '2026-02-17'
)
LEFT JOIN calendario ON fecha_asignacion = fecha_gestion
WHERE posicion <= 10
