-- The calls with a client id and a plausible date, numbered per client, day and channel.
-- uses: feed_rows
SELECT *,
    row_number() OVER (PARTITION BY cod_luna, fecha_gestion, canal_origen ORDER BY feed_position) AS secuencia_gestion
FROM feed_rows WHERE cod_luna IS NOT NULL AND fecha_gestion >= DATE '2025-01-01'
