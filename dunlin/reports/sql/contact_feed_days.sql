-- What each raw call feed holds for each day.
-- uses: feed_rows
SELECT canal_origen, fecha_gestion AS fecha, count(*) AS total_registros, count(cod_luna) AS con_document_valido,
    count(DISTINCT cod_luna) AS clientes_unicos, min(timestamp_gestion) AS primera_gestion,
    max(timestamp_gestion) AS ultima_gestion
FROM feed_rows WHERE fecha_gestion IS NOT NULL GROUP BY ALL
