-- Cost and return per month and channel, with each call at the price of its day.
-- uses: contacts_unified, stage_payments
WITH prices AS (
    SELECT canal_origen, vigente_desde AS fecha_gestion, max(tarifa)::DECIMAL(18, 6) AS price
    FROM tarifa_canal WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
), events AS (
    SELECT fecha_gestion AS happened, canal_origen, es_contacto_efectivo, es_compromiso, price
    FROM contacts_unified ASOF LEFT JOIN prices USING (canal_origen, fecha_gestion)
    UNION ALL BY NAME
    SELECT fecha_pago AS happened, canal_atribuido AS canal_origen, monto_pagado::DECIMAL(18, 2) AS paid,
        efectividad_atribucion::DECIMAL(2, 1) AS score
    FROM stage_payments WHERE tiene_gestion_previa
)
SELECT date_trunc('month', happened)::DATE AS mes, canal_origen, count(es_compromiso) AS total_gestiones,
    count(*) FILTER (es_contacto_efectivo) AS contactos_efectivos, count(*) FILTER (es_compromiso) AS compromisos,
    count(paid) AS pagos_atribuidos, ifnull(sum(paid), 0)::DOUBLE AS monto_atribuido,
    round(ifnull(sum(paid * score), 0), 2)::DOUBLE AS monto_ponderado,
    total_gestiones - count(price) AS gestiones_sin_tarifa, round(ifnull(sum(price), 0), 2)::DOUBLE AS costo_total,
    costo_total / nullif(count(price), 0) AS costo_por_gestion,
    costo_total / nullif(contactos_efectivos, 0) AS costo_por_contacto,
    costo_total / nullif(compromisos, 0) AS costo_por_compromiso,
    monto_ponderado / nullif(total_gestiones, 0) AS monto_por_gestion,
    monto_ponderado / nullif(costo_total, 0) - 1 AS retorno
FROM events GROUP BY 1, 2
