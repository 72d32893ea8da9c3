"""Named views for querying the warehouse with SQL."""

from datetime import date

from dunlin.functions.dates import utc_day_sql
from dunlin.plans.facts import StagedFacts
from dunlin.reports import calendar, kpi
from dunlin.sources.warehouse import Warehouse

DASHBOARD_VIEW = "vw_graficos_por_vencimiento"


def publish_views(
    warehouse: Warehouse, today: date | None = None, database: str | None = None
) -> list[str]:
    """Create persistent catalog views for the four staged tables and the dashboard, and return their names.

    The views are not materialized and read only the staged tables, whose new partitions are registered by each load.
    Republishing replaces the views without modifying any table. Any session can query them for the lifetime of the
    catalog. As with any Spark table, a session caches the file listing after reading a view, until it runs
    `REFRESH TABLE` on the underlying table or `spark.sql.metadataCacheTTLSeconds` expires.

    Args:
        today: Fixed as-of date for the dashboard's lookback window. Defaults to the UTC date at query time.
        database: Target database for the views. Defaults to the session's current database.
    """
    spark = warehouse.spark
    prefix = f"{database}." if database else ""
    tables = {
        "stg_asignacion": warehouse.assignments,
        "stg_deudas": warehouse.debts,
        "stg_gestiones": warehouse.contacts,
        "stg_pagos": warehouse.payments,
    }
    table_names = {
        view: table.in_catalog(table.days()) for view, table in tables.items()
    }
    today_sql = (
        f"DATE '{today.isoformat()}'" if today else utc_day_sql("current_timestamp()")
    )
    queries = {
        view: f"SELECT {', '.join(tables[view].schema.names)} FROM {name}"
        for view, name in table_names.items()
    }
    queries[DASHBOARD_VIEW] = kpi.dashboard_sql(
        table_names["stg_gestiones"], table_names["stg_pagos"], today_sql
    )
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for view, query in queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}{view} AS {query}")
    return [prefix + view for view in queries]


def register_views(facts: StagedFacts) -> list[str]:
    """Register the staged tables and the two dashboards as temporary views, and return their names.

    The views add derived columns that the tables don't store. They only include files that exist at registration
    time, so register them again after a load.
    """
    warehouse = facts.warehouse
    calendar_df = facts.derived_calendar
    campaigns_df = calendar_df.selectExpr(
        "archivo AS archivo_cartera", "fecha_asignacion", "fecha_cierre", "dias_gestion"
    )
    views = {
        "calendario": calendar_df,
        "stg_asignacion": facts.assignments,
        "stg_deudas": facts.debts.join(
            campaigns_df, "archivo_cartera", "left"
        ).selectExpr(
            "*",
            "fecha_deuda AS fecha_deuda_construida",
            "tipo_activacion = 'APERTURA' AS es_dia_apertura",
            "es_gestionable AS tiene_asignacion",
        ),
        "stg_gestiones": warehouse.contacts.read(),
        "stg_pagos": facts.payments.selectExpr(
            "*", "fecha_gestion_atribuida AS fecha_ultima_gestion"
        ),
        "run_log": warehouse.run_log.read(),
        "calendar_status_view": calendar.status_view(calendar_df, facts.today),
        "kpi_due_buckets": kpi.due_bucket_indicators(
            kpi.dashboard_days(facts), facts.payments
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
