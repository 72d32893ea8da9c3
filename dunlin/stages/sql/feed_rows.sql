-- Every row of both call feeds, with the client id if it can be read.
SELECT *, timestamp_gestion::DATE AS fecha_gestion,
    if(regexp_full_match(trim(document, ' '), '[+-]?[0-9]+'), try_cast(document AS BIGINT), NULL) AS cod_luna
FROM (
    SELECT 'BOT' AS canal_origen, document, fecha_hora AT TIME ZONE 'UTC' AS timestamp_gestion, management,
        sub_management, compromiso, (fecha_compromiso AT TIME ZONE 'UTC')::DATE AS promised_day, weight,
        ifnull(compromiso, '') <> '' AS es_compromiso,
        if(regexp_full_match(trim(compromiso, ' '), '[+-]?[0-9]+(\.[0-9]+)?'), try_cast(compromiso AS DOUBLE), NULL)
            AS monto_compromiso,
        row_number() OVER (
            ORDER BY fecha_hora, document, management, sub_management, compromiso, fecha_compromiso, weight
        ) AS feed_position
    FROM contactos_bot
    UNION ALL BY NAME
    SELECT 'HUMANO' AS canal_origen, document, fecha_hora AT TIME ZONE 'UTC' AS timestamp_gestion, nombre_agente,
        management, sub_management, n3, fecha_compromiso AS promised_day, weight,
        ifnull(monto_compromiso, 0) > 0 AS es_compromiso, monto_compromiso,
        row_number() OVER (
            ORDER BY fecha_hora, document, nombre_agente, management, sub_management, n3, monto_compromiso,
                fecha_compromiso, weight
        ) AS feed_position
    FROM contactos_humano
)
