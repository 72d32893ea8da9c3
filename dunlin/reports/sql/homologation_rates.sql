-- The share of translated outcomes per day and channel.
-- uses: contacts_homologated
SELECT fecha_gestion, canal_origen, count(*) AS total_gestiones,
    count(nullif(grupo_respuesta, management_original)) AS homologadas,
    count(DISTINCT management_original) AS management_distintos, count(DISTINCT grupo_respuesta) AS grupos_distintos,
    ((20000 * homologadas + total_gestiones) // (2 * total_gestiones)) / 100 AS pct_homologacion,
    if(5 * homologadas >= 4 * total_gestiones, 'BUENA', if(2 * homologadas >= total_gestiones, 'PARCIAL', 'REVISAR'))
        AS evaluacion,
    evaluacion <> 'BUENA' AS alerta
FROM contacts_homologated GROUP BY 1, 2
