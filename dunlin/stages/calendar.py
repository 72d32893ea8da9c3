"""Derived columns for the campaign calendar, which has one manually entered row per portfolio file."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import business_days, is_weekend, week_of_year
from dunlin.functions.labels import first_match, is_true
from dunlin.functions.text import contains_ignore_case

DEFAULT_CAMPAIGN_DAYS = 42
CLOSING_SOON_DAYS = 5
NO_CLOSE_DATE = -1

# Maps the calendar's own portfolio type labels to the file name substrings that identify them. The first match wins.
PORTFOLIO_TYPES = {"TEMPRANA": "TEMPRANA", "CUOTA_FRACCION": "CF_ANN", "ALTAS": "AN"}

# Maps each part of the month to its inclusive range of billing-cycle days.
DUE_RANGES = {
    "INICIO_MES": (1, 5),
    "MEDIO_MES": (6, 15),
    "FINAL_MES": (16, 25),
    "CIERRE_MES": (26, 31),
}


def campaign_days() -> Column:
    """Count business days from assignment to close, falling back to the planned close, then the default end date."""
    default_end = F.date_add("fecha_asignacion", DEFAULT_CAMPAIGN_DAYS)
    return business_days(
        F.col("fecha_asignacion"),
        F.coalesce("fecha_cierre", "fecha_cierre_planificada", default_end),
    )


def is_active_on(date_expr: str) -> Column:
    """Return whether a portfolio is active on a date (a column name or SQL expression), including its close date."""
    return F.expr(
        f"fecha_asignacion <= {date_expr} AND (fecha_cierre IS NULL OR fecha_cierre >= {date_expr})"
    )


def derive_calendar(calendar: DataFrame, as_of_date: date) -> DataFrame:
    """Add or refresh each portfolio's business-day durations, date attributes, type and status on `as_of_date`."""
    start_date = F.col("fecha_asignacion")
    close_date = F.col("fecha_cierre")
    end_date = F.coalesce(close_date, "fecha_cierre_planificada")
    is_closed = is_true(close_date <= as_of_date)
    status_conditions = {
        "CERRADA": is_closed,
        "PENDIENTE_FECHA_CIERRE": end_date.isNull(),
        "VENCIDA": end_date <= as_of_date,
        "PROXIMA_A_CERRAR": end_date <= as_of_date + timedelta(CLOSING_SOON_DAYS),
    }
    due_range_conditions = {
        label: F.col("vencimiento").between(*bounds)
        for label, bounds in DUE_RANGES.items()
    }
    type_conditions = {
        label: contains_ignore_case("archivo", keyword)
        for label, keyword in PORTFOLIO_TYPES.items()
    }
    return calendar.withColumns(
        {
            "dias_gestion": campaign_days(),
            "dias_para_cierre": F.coalesce(
                F.when(is_closed, 0),
                business_days(F.lit(as_of_date), end_date),
                F.lit(NO_CLOSE_DATE),
            ),
            "duracion_campana_dias_habiles": business_days(start_date, close_date),
            "es_cartera_abierta": ~is_closed,
            "anno_asignacion": F.year(start_date).cast("long"),
            "mes_asignacion": F.month(start_date).cast("long"),
            "periodo_asignacion": F.date_format(start_date, "yyyy-MM"),
            "semana_asignacion": week_of_year(start_date),
            "dia_semana_asignacion": F.dayofweek(start_date).cast("long"),
            "es_dia_habil": ~is_weekend(start_date),
            "densidad_clientes": F.try_divide("cant_cod_luna_unique", "cantcuenta"),
            "rango_vencimiento": first_match(due_range_conditions, "INVALIDO"),
            "tipo_cartera": first_match(type_conditions, "OTRAS"),
            "estado_cartera": first_match(status_conditions, "ACTIVA"),
        }
    )
