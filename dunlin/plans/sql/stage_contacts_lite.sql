-- Each call per portfolio file that opens on its day, with the client's totals there.
-- uses: contacts_unified
SELECT cod_luna, ifnull(archivo, 'SIN_CARTERA') AS archivo_cartera, fecha_gestion, canal_origen, secuencia_gestion,
    grupo_respuesta, weight_original,
    weight_original IS NOT NULL AND rank() OVER (
        PARTITION BY cod_luna, archivo, fecha_gestion, canal_origen ORDER BY weight_original DESC
    ) = 1 AS es_mejor_gestion_dia,
    count(*) OVER client AS gestiones_canal, count(*) FILTER (es_compromiso) OVER client AS compromisos_canal,
    count(*) FILTER (es_contacto_efectivo) OVER client AS contactos_efectivos_canal,
    ifnull(sum(weight_original) OVER client, 0)::BIGINT AS weight_canal,
    ifnull(sum(monto_compromiso) OVER client, 0) AS monto_compromisos_canal
FROM contacts_unified LEFT JOIN calendario ON fecha_asignacion = fecha_gestion
WINDOW client AS (PARTITION BY cod_luna, archivo, canal_origen)
