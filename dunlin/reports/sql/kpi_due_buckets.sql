-- The seven indicators per portfolio type, due bucket, day and channel.
-- uses: stage_contacts, stage_payments
WITH contacts AS (
    SELECT *, greatest((fecha_vencimiento_cliente - fecha_gestion + 2) // 4, 1) AS bucket,
        nivel_1 LIKE '%CONTACTO_DIRECTO%' OR nivel_1 LIKE '%HABLA_TITULAR%' AS is_direct,
        nivel_1 LIKE '%CONTACTO_INDIRECTO%' OR nivel_1 LIKE '%TERCERO%' AS is_indirect,
        EXISTS (
            FROM stage_payments p
            WHERE p.cod_luna = c.cod_luna::VARCHAR AND id_archivo_asignacion = archivo_cartera
                AND p.fecha_compromiso = fecha_gestion
        ) AS is_paid
    FROM stage_contacts c
    WHERE fecha_gestion >= DATE '2026-02-28' - 90 AND fecha_vencimiento_cliente - fecha_gestion BETWEEN 1 AND 25
), cells AS (
    SELECT tipo_cartera, bucket, fecha_gestion, canal_origen, count(*) AS n,
        count(*) FILTER (es_contacto_efectivo) AS reached, count(*) FILTER (es_compromiso) AS promises,
        count(*) FILTER (is_paid) AS paid, count(*) FILTER (es_contacto_efectivo OR es_compromiso) AS useful,
        count(*) FILTER (es_contacto_efectivo AND is_direct) AS direct,
        count(*) FILTER (es_contacto_efectivo AND is_indirect AND NOT is_direct) AS indirect,
        sum(weight_original) AS weights, count(weight_original) AS weighed
    FROM contacts GROUP BY ALL
)
SELECT tipo_cartera AS cartera,
    ['VCTO_05', 'VCTO_09', 'VCTO_13', 'VCTO_17', 'VCTO_21', 'VCTO_25'][bucket] AS vencimiento,
    fecha_gestion AS dia_calendario, canal_origen, year(fecha_gestion) AS anio, month(fecha_gestion) AS mes,
    bucket AS orden_vencimiento,
    ((20000 * reached + n) // (2 * n)) / 100 AS contactabilidad,
    ((20000 * promises + reached) // nullif(2 * reached, 0)) / 100 AS conversion,
    ((20000 * paid + promises) // nullif(2 * promises, 0)) / 100 AS tasa_cierre,
    ((20000 * useful + n) // (2 * n)) / 100 AS efectividad,
    sign(weights) * ((200 * abs(weights) + weighed) // nullif(2 * weighed, 0)) / 100 AS intensidad,
    ((20000 * direct + reached) // nullif(2 * reached, 0)) / 100 AS cd_porcentaje,
    ((20000 * indirect + reached) // nullif(2 * reached, 0)) / 100 AS ci_porcentaje,
    n AS total_gestiones, reached AS total_contactos, promises AS total_compromisos, paid AS total_pagos_efectivos
FROM cells
