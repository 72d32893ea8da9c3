-- Each load day's measurable share against that of the earlier days of its kind.
-- uses: stage_debts
WITH days AS (
    SELECT fecha_proceso, tipo_activacion = 'APERTURA' AS opening, count(*) AS n, count(*) FILTER (es_medible) AS hits
    FROM stage_debts GROUP BY ALL
)
SELECT d.fecha_proceso, d.opening AS es_dia_apertura, d.n AS total_deudas, d.hits AS medibles, d.hits / d.n AS ratio,
    sum(e.hits) / sum(e.n) AS ratio_historico, d.opening AND d.hits = 0 AS alerta_sin_medibles,
    NOT d.opening AND d.hits > 0 AS alerta_medibles_subsiguiente,
    ifnull(10 * abs(d.hits * sum(e.n) - sum(e.hits) * d.n) > 3 * sum(e.hits) * d.n, false) AS alerta_ratio
FROM days d LEFT JOIN days e ON e.opening = d.opening AND e.fecha_proceso < d.fecha_proceso
GROUP BY 1, 2, 3, 4
