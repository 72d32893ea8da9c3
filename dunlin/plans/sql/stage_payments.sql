-- Each traced payment with the last of all the client's calls up to its day, and the score that follows.
-- uses: payment_context, contacts_unified
WITH attributed AS (
    SELECT p.*, fecha_gestion AS fecha_gestion_atribuida, ifnull(canal_origen, 'SIN_GESTION_PREVIA') AS canal_atribuido,
        ifnull(operador_final, 'SIN_GESTION_PREVIA') AS operador_atribuido, fecha_compromiso, monto_compromiso,
        ifnull(es_compromiso, false) AS es_pago_con_pdp,
        if(es_compromiso, fecha_pago - fecha_compromiso, NULL) AS late, fecha_pago - fecha_gestion AS gap
    FROM payment_context p
    LEFT JOIN contacts_unified c ON c.cod_luna::VARCHAR = p.cod_luna AND fecha_gestion <= fecha_pago
    QUALIFY row_number() OVER (
        PARTITION BY nro_documento, fecha_pago
        ORDER BY timestamp_gestion DESC, canal_origen DESC, secuencia_gestion DESC
    ) = 1
)
SELECT * EXCLUDE (late, gap), ifnull(late BETWEEN 0 AND 7, false) AS pdp_estaba_vigente,
    ifnull(late = 0, false) AS pago_es_puntual, gap IS NOT NULL AS tiene_gestion_previa,
    gap AS dias_entre_gestion_y_pago,
    (CASE WHEN late = 0 THEN 1.0 WHEN late <= 3 THEN 0.8 WHEN late <= 7 THEN 0.6 WHEN gap <= 7 THEN 0.4
        WHEN gap > 7 THEN 0.2 ELSE 0 END)::DOUBLE AS efectividad_atribucion,
    CASE WHEN late = 0 THEN 'PUNTUAL' WHEN late <= 7 THEN 'TARDIO_PDP' WHEN gap >= 0 THEN 'POST_GESTION'
        ELSE 'ESPONTANEO' END AS tipo_pago,
    CASE WHEN late <= 3 THEN 'ALTA' WHEN late <= 7 OR gap <= 7 THEN 'MEDIA' WHEN gap > 7 THEN 'BAJA'
        ELSE 'SIN_ATRIBUCION' END AS categoria_efectividad
FROM attributed
