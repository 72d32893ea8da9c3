-- Each date with the files that open, are measured or are under way on it.
-- uses: history_days
SELECT fecha, archivo, fecha_asignacion, fecha_trandeuda, fecha_cierre, fecha = fecha_asignacion AS es_apertura,
    fecha = fecha_trandeuda AS es_medicion, ifnull(fecha BETWEEN fecha_asignacion AND fecha_cierre, false) AS en_ventana
FROM history_days, calendario WHERE es_apertura OR es_medicion OR en_ventana
