-- Each portfolio's closing status, schedule state and client density.
-- uses: calendar_derive
SELECT archivo, d.fecha_asignacion, dias_para_cierre, estado_cartera,
    CASE dias_para_cierre WHEN -1 THEN 'PENDIENTE_FECHA_CIERRE' WHEN 0 THEN 'VENCIDA/CERRADA'
        ELSE if(dias_para_cierre <= 5, 'PROXIMA_A_CERRAR', 'ACTIVA') END AS estado_visual,
    CASE sign(fecha_cierre - DATE '2026-02-28') WHEN 1 THEN 'PROGRAMADA' WHEN 0 THEN 'CERRANDO_HOY'
        WHEN -1 THEN 'CERRADA' ELSE 'ACTIVA' END AS estado_programa,
    printf('%.1f%%', ((2000 * cant_cod_luna_unique + cantcuenta) // nullif(2 * cantcuenta, 0)) / 10)
        AS densidad_clientes_pct
FROM calendar_derive d JOIN calendario USING (archivo)
