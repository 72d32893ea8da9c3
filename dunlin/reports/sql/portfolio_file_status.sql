-- Expected and delivered portfolio files side by side.
WITH received AS (
    SELECT archivo, count(*) AS n, count(DISTINCT if(cuenta IS NULL, NULL, cod_luna)) AS clients,
        count(DISTINCT if(cod_luna IS NULL, NULL, cuenta)) AS accounts
    FROM asignacion_raw WHERE archivo IS NOT NULL GROUP BY ALL
)
SELECT archivo, if(fecha_asignacion IS NULL, 'SIN_CALENDARIO', if(clients > 0, 'PROCESADO', 'PENDIENTE')) AS estado,
    fecha_asignacion, cant_cod_luna_unique AS clientes_declarados, cantcuenta AS cuentas_declaradas,
    ifnull(n, 0) AS filas_recibidas, ifnull(clients, 0) AS clientes_recibidos, ifnull(accounts, 0) AS cuentas_recibidas
FROM (SELECT * REPLACE (archivo || '.txt' AS archivo) FROM calendario) FULL JOIN received USING (archivo)
