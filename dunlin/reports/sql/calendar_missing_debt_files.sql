-- Opened portfolios without a debt file on their measuring day.
-- uses: dated_listings
SELECT archivo, fecha_asignacion, fecha_trandeuda, strftime(fecha_trandeuda, 'TRAN_DEUDA_%d%m') AS archivo_esperado
FROM calendario
WHERE fecha_asignacion <= DATE '2026-02-28'
    AND NOT EXISTS (FROM dated_listings WHERE is_complete AND fecha_deuda = fecha_trandeuda)
