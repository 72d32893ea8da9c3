-- The complete raw payments, totalled per bill and day.
SELECT nro_documento, (fecha_pago AT TIME ZONE 'UTC')::DATE AS fecha_pago,
    round(sum(monto_cancelado::DECIMAL(24, 6)), 2)::DOUBLE AS monto_pagado
FROM pagos_raw WHERE COLUMNS(*) IS NOT NULL GROUP BY 1, 2
