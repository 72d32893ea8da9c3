-- This month's best contactability per due bucket and portfolio type.
-- uses: kpi_due_buckets
SELECT vencimiento, orden_vencimiento AS orden,
    max(contactabilidad) FILTER (cartera = 'TEMPRANA') AS temprana_contactabilidad,
    max(contactabilidad) FILTER (cartera = 'CUOTA_FRACCIONAMIENTO') AS fraccionamiento_contactabilidad,
    max(contactabilidad) FILTER (cartera = 'ALTAS_NUEVAS') AS altas_nuevas_contactabilidad
FROM kpi_due_buckets WHERE (anio, mes) = (2026, 2) GROUP BY ALL
