-- The portfolios in force for each client and day with calls.
-- uses: contacts_unified, stage_assignments, stage_debts
WITH held AS (
    SELECT c.cod_luna, fecha_gestion, ifnull(archivo, 'SIN_CARTERA') AS archivo_cartera,
        ifnull(tipo_cartera, 'OTRAS') AS tipo_cartera, fecha_vencimiento AS fecha_vencimiento_cliente,
        ifnull(categoria_vencimiento, 'SIN_VENCIMIENTO') AS categoria_vencimiento,
        ifnull(segmento_gestion, 'SIN_SEGMENTO') AS segmento_gestion,
        ifnull(zona_geografica, 'SIN_ZONA') AS zona_geografica,
        ifnull(strftime(fecha_vencimiento, 'CICLICA_%d'), 'SIN_CICLICA') AS ciclica_vencimiento,
        archivo IS NOT NULL AS tiene_asignacion, d.cod_luna IS NOT NULL AS tiene_deuda
    FROM (SELECT DISTINCT cod_luna, fecha_gestion FROM contacts_unified) c
    LEFT JOIN (FROM stage_assignments WHERE flag_cliente_unico = 1) a ON a.cod_luna = c.cod_luna::VARCHAR
        AND fecha_gestion BETWEEN fecha_asignacion AND ifnull(fecha_cierre, 'infinity'::DATE)
    LEFT JOIN (SELECT DISTINCT cod_luna, fecha_deuda FROM stage_debts) d
        ON d.cod_luna = c.cod_luna::VARCHAR AND fecha_deuda = fecha_gestion
)
SELECT *, tiene_asignacion OR tiene_deuda AS es_gestion_medible,
    if(tiene_asignacion, if(tiene_deuda, 'ASIGNACION_Y_DEUDA', 'SOLO_ASIGNACION'),
        if(tiene_deuda, 'SOLO_DEUDA', 'NO_MEDIBLE')) AS tipo_medibilidad
FROM held
