-- Each client's best call of the day by its percentile within its channel.
-- uses: contacts_unified
SELECT cod_luna, fecha_gestion, canal_origen, timestamp_gestion, weight_original, weight_normalizado,
    count(*) OVER (PARTITION BY cod_luna, fecha_gestion) AS candidatos
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY canal_origen ORDER BY weight_original) AS weight_normalizado
    FROM contacts_unified WHERE weight_original IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY cod_luna, fecha_gestion ORDER BY weight_normalizado DESC, timestamp_gestion, canal_origen DESC
) = 1
