-- Recovery against debt and target, per portfolio and arrears segment.
-- uses: stage_assignments, stage_debts, payment_context
WITH owed AS (
    SELECT cod_luna, cod_cuenta, archivo_cartera AS archivo, sum(monto_exigible) AS debt
    FROM (
        FROM stage_debts QUALIFY row_number() OVER (
            PARTITION BY cod_luna, cod_cuenta, archivo_cartera, nro_documento ORDER BY secuencia_activacion
        ) = 1
    )
    GROUP BY 1, 2, 3
), recovered AS (
    SELECT cod_luna, cod_cuenta, id_archivo_asignacion AS archivo, sum(monto_pagado) AS paid
    FROM payment_context GROUP BY ALL
)
SELECT archivo, segmento_gestion, count(*) AS cuentas, objetivo_recupero,
    round(ifnull(sum(debt), 0), 2) AS monto_gestionable, round(ifnull(sum(paid), 0), 2) AS monto_recuperado,
    if(monto_gestionable > 0, monto_recuperado / monto_gestionable, NULL) AS tasa_recupero,
    tasa_recupero >= objetivo_recupero AS cumple_objetivo
FROM stage_assignments
LEFT JOIN owed USING (cod_luna, cod_cuenta, archivo) LEFT JOIN recovered USING (cod_luna, cod_cuenta, archivo)
GROUP BY archivo, segmento_gestion, objetivo_recupero
