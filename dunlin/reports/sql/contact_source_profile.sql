-- A profile of each raw call feed.
-- uses: feed_rows
SELECT canal_origen, count(feed_position) AS total_registros, count(cod_luna) AS con_document_valido,
    count(DISTINCT cod_luna) AS clientes_unicos, count(feed_position) - count(fecha_gestion) AS sin_fecha,
    min(timestamp_gestion) AS primera_gestion, max(timestamp_gestion) AS ultima_gestion,
    count(DISTINCT fecha_gestion) AS dias_unicos,
    count(cod_luna) FILTER (fecha_gestion IN (SELECT fecha_asignacion FROM calendario)) AS en_dia_apertura
FROM (VALUES ('BOT'), ('HUMANO')) AS channels(canal_origen) LEFT JOIN feed_rows USING (canal_origen)
GROUP BY 1
