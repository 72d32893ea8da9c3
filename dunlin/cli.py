"""Command-line interface: `python -m dunlin --source DIR --warehouse DIR <command>`."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from dunlin.catalog import get_named_queries
from dunlin.functions.dates import Period
from dunlin.plans.backfill import backfill, catch_up
from dunlin.plans.calendar_upkeep import (
    PortfolioFile,
    close_files,
    refresh_calendar,
    register_file,
)
from dunlin.plans.daily import run_day, staged_totals
from dunlin.plans.facts import open_facts
from dunlin.plans.loads import Loader
from dunlin.plans.maintenance import (
    DAYS_TO_KEEP_LOGS,
    import_legacy_logs,
    run_weekly_maintenance,
)
from dunlin.plans.run_log import COMPLETED, get_run_history, latest_summaries
from dunlin.quality.suites import check_all, coverage_figures
from dunlin.reports import contacts
from dunlin.reports.calendar import portfolios_on
from dunlin.reports.views import publish_views, register_views
from dunlin.session import build_session
from dunlin.settings import DEFAULTS, Settings
from dunlin.sources.raw import RawInputs
from dunlin.sources.table import Table
from dunlin.sources.warehouse import Warehouse
from dunlin.stages.calls import CHANNELS
from dunlin.streaming import jobs
from dunlin.streaming.feeds import read_feed

MAX_DISPLAY_ROWS = 50

# Options of the `query` command that are forwarded to the queries that accept them.
QUERY_OPTIONS = (
    "months",
    "buckets",
    "size",
    "limit",
    "channel",
    "file_filter",
    "client",
    "account",
    "profiles",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if any date fails to load or the quality gate fails."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if missing := [
        f"--{name}" for name in arguments.needs if getattr(arguments, name) is None
    ]:
        parser.error(f"this command needs {' and '.join(missing)}")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("dunlin").setLevel(logging.INFO)
    return arguments.command(arguments) or 0


def _build_parser() -> ArgumentParser:
    date_opts = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    parser = ArgumentParser(
        prog="dunlin", description="Load, check and report on debt-collection data."
    )
    parser.add_argument("--source", help="folder of the raw feeds")
    parser.add_argument("--warehouse", help="folder of the staged tables")
    parser.add_argument(
        "--today",
        **date_opts,
        default=datetime.now(UTC).date(),
        help="default: the current UTC day",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        handler: Callable,
        required_args: Sequence[str] = ("source", "warehouse"),
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, needs=required_args)
        return subparser

    daily_cmd = add_command("daily", _run_daily)
    daily_cmd.add_argument("--full", action="store_true", help="restate all dates")
    monitor_cmd = add_command("monitor", _run_monitor)
    backfill_cmd = add_command("backfill", _run_backfill)
    backfill_cmd.add_argument(
        "--again",
        action="store_true",
        help="also repeat the loads that the log shows as finished",
    )
    for subparser in (backfill_cmd, add_command("catch-up", _run_catch_up)):
        subparser.add_argument("--first", **date_opts, required=True)
        subparser.add_argument("--last", **date_opts, help="default: today")

    load_cmd = add_command("load", _run_load)
    load_cmd.add_argument(
        "stage",
        choices=["assignments", "debts", "contacts", "contacts-lite", "payments"],
    )
    load_cmd.add_argument(
        "--file-filter",
        help="assignments and debts: only files with this text in their name",
    )
    load_cmd.add_argument(
        "--channel", choices=CHANNELS, help="contacts: only this channel"
    )
    load_cmd.add_argument(
        "--replace",
        action="store_true",
        help="contacts: delete and reload instead of merging",
    )
    quality_cmd = add_command("quality", _run_quality_checks, required_args=["source"])
    for subparser in (load_cmd, quality_cmd):
        subparser.add_argument("--first", **date_opts, help="default: no limit")
        subparser.add_argument("--last", **date_opts, help="default: no limit")

    add_command("import-logs", _import_logs)
    add_command("weekly", _run_weekly).add_argument(
        "--days-to-keep", type=int, default=DAYS_TO_KEEP_LOGS
    )

    stream_cmd = add_command("stream", _run_stream)
    stream_cmd.add_argument(
        "job", choices=["call-counts", "best-calls", "debts", "payments"]
    )
    stream_cmd.add_argument(
        "--landing",
        required=True,
        help="folder in which files arrive, in one subfolder per feed",
    )
    stream_cmd.add_argument(
        "--every",
        help="interval between batches, such as '1 minute'; default: catch up and stop",
    )

    register_cmd = add_command("register-file", _register_file)
    register_cmd.add_argument("archivo")
    register_cmd.add_argument(
        "--clients", dest="cant_cod_luna_unique", type=int, required=True
    )
    register_cmd.add_argument("--accounts", dest="cantcuenta", type=int, required=True)
    register_cmd.add_argument(
        "--opens", dest="fecha_asignacion", **date_opts, required=True
    )
    register_cmd.add_argument(
        "--measured-on", dest="fecha_trandeuda", **date_opts, required=True
    )
    register_cmd.add_argument(
        "--cycle-day", dest="vencimiento", type=int, required=True
    )
    register_cmd.add_argument("--closes", dest="fecha_cierre", **date_opts)
    register_cmd.add_argument(
        "--planned-close", dest="fecha_cierre_planificada", **date_opts
    )
    close_cmd = add_command("close-files", _close_files)
    close_cmd.add_argument("pattern", help="a LIKE pattern for the whole file name")

    add_command("list", _list_queries, required_args=[])
    query_cmd = add_command("query", _run_query, required_args=["source"])
    query_cmd.add_argument("name", choices=list(get_named_queries()), metavar="NAME")
    query_cmd.add_argument(
        "--history-start",
        **date_opts,
        default=DEFAULTS.history_start,
        help="first day of the history",
    )
    query_cmd.add_argument(
        "--first",
        **date_opts,
        help="first day of the period; --date makes a period of one day",
    )
    query_cmd.add_argument(
        "--last",
        **date_opts,
        help="last day of the period; default: today, if --first is given",
    )
    query_cmd.add_argument(
        "--months", **date_opts, nargs="+", help="any day of each month"
    )
    query_cmd.add_argument("--buckets", nargs="+")
    query_cmd.add_argument("--size", type=int)
    query_cmd.add_argument("--limit", type=int)
    query_cmd.add_argument("--channel", choices=CHANNELS)
    query_cmd.add_argument("--file-filter")
    query_cmd.add_argument("--client")
    query_cmd.add_argument("--account")
    query_cmd.add_argument(
        "--profiles",
        nargs="+",
        metavar="TOML",
        help="files with the limits of the alert rules",
    )
    views_cmd = add_command(
        "publish-views", _publish_views, required_args=["warehouse"]
    )
    views_cmd.add_argument("--database", help="default: the current one")
    views_cmd.add_argument(
        "--as-of", **date_opts, help="default: the day on which a view is read"
    )
    sql_cmd = add_command("sql", _run_sql)
    sql_cmd.add_argument("statement")
    for subparser in (query_cmd, sql_cmd):
        subparser.add_argument(
            "--output",
            help="write the whole result to this new folder instead of showing it",
        )
        subparser.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )

    for subparser in (daily_cmd, monitor_cmd, close_cmd, query_cmd):
        subparser.add_argument("--date", **date_opts, help="default: today")
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_loader(arguments: Namespace) -> Loader:
    spark = _get_spark_session()
    return Loader(
        RawInputs(spark, arguments.source),
        Warehouse(spark, arguments.warehouse),
        arguments.today,
    )


def _get_calendar_table(arguments: Namespace) -> Table:
    loader = _build_loader(arguments)
    if not loader.warehouse.calendar.days():
        refresh_calendar(
            loader.warehouse.calendar, loader.raw["calendario"], loader.today
        )
    return loader.warehouse.calendar


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _print_summary(summary: Sequence[Mapping[str, object]]) -> None:
    for row in summary[-MAX_DISPLAY_ROWS:]:
        print(", ".join(f"{name}={value}" for name, value in row.items()))


def _run_daily(arguments: Namespace) -> None:
    """Load all four stages for one date."""
    loader = _build_loader(arguments)
    process_date = arguments.date or arguments.today
    _show(run_day(loader, process_date, full=arguments.full))
    log_date = arguments.today if arguments.full else process_date
    for stage, summary in latest_summaries(
        loader.warehouse.run_log.read(), log_date
    ).items():
        print(stage)
        _print_summary(summary)


def _run_backfill(arguments: Namespace) -> int:
    """Backfill a date range with the same results as daily runs, skipping completed loads."""
    period = Period(arguments.first, arguments.last or arguments.today)
    failures = backfill(_build_loader(arguments), period, again=arguments.again)
    for failed_day, error in failures.items():
        print(f"{failed_day} was not loaded: {error}")
    return int(bool(failures))


def _run_catch_up(arguments: Namespace) -> None:
    """Rerun and list failed or skipped loads, and repair downstream loads that ran without them."""
    loads_df = catch_up(
        _build_loader(arguments),
        Period(arguments.first, arguments.last or arguments.today),
    )
    _show(
        loads_df.filter(f"estado_previo <> '{COMPLETED}'").orderBy(
            "fecha", "stage_name"
        )
    )


def _run_load(arguments: Namespace) -> None:
    """Load one stage for a date range, or for all dates."""
    loader = _build_loader(arguments)
    period = Period(arguments.first, arguments.last)
    match arguments.stage:
        case "assignments":
            changes = loader.assignments(period, file_filter=arguments.file_filter)
        case "debts":
            changes = loader.debts(period, file_filter=arguments.file_filter)
        case "contacts" if arguments.replace:
            changes = loader.replace_contacts(period, channel=arguments.channel)
        case "contacts":
            changes = loader.contacts(period, channel=arguments.channel)
        case "contacts-lite":
            changes = loader.contacts_lite(period, channel=arguments.channel)
        case _:
            changes = loader.payments(period)
    print(
        f"{changes.inserted} inserted, {changes.updated} updated, {changes.deleted} deleted"
    )
    _print_summary(changes.summary)


def _run_monitor(arguments: Namespace) -> None:
    """Show the portfolios, staged totals and run log for a date."""
    loader = _build_loader(arguments)
    process_date = arguments.date or arguments.today
    warehouse = loader.warehouse
    period = Period.day(process_date)
    portfolios_df = portfolios_on(loader.facts.calendar, process_date)
    _show(
        portfolios_df.select(
            "archivo", "fecha_asignacion", "fecha_trandeuda", "fecha_cierre"
        ).orderBy("archivo")
    )
    _show(staged_totals(warehouse, period))
    _show(
        contacts.slice_counts(warehouse.contacts.read(period)).orderBy(
            "canal_origen", "archivo_cartera"
        )
    )
    _show(
        get_run_history(warehouse.run_log.read(), process_date).orderBy(
            "orden", ascending=False
        )
    )


def _run_quality_checks(arguments: Namespace) -> int:
    """Run all data quality checks and fail if any stage's pass rate is too low."""
    facts = open_facts(
        _get_spark_session(),
        arguments.source,
        Settings(arguments.today, warehouse_dir=arguments.warehouse),
    )
    period = Period(arguments.first, arguments.last)
    stage_results = check_all(facts, period).orderBy("stage_name").collect()
    for stage in stage_results:
        print(
            f"{stage.stage_name}: {stage.tests_passed} of {stage.total_tests} passed, {stage.violaciones} violations"
        )
    for check in coverage_figures(facts, period).collect():
        coverage = (
            "no rows" if check.pct_cobertura is None else f"{check.pct_cobertura} %"
        )
        print(
            f"{check.test_name}: {check.resultado}, {coverage} ({check.cubiertos} of {check.total})"
        )
    return int(any(stage.alerta_calidad for stage in stage_results))


def _import_logs(arguments: Namespace) -> None:
    """Import legacy run logs into the warehouse, where weekly maintenance purges them once they expire."""
    loader = _build_loader(arguments)
    import_legacy_logs(loader.raw, loader.warehouse)


def _run_weekly(arguments: Namespace) -> None:
    """Purge old log rows and reload last week's assignments."""
    _show(run_weekly_maintenance(_build_loader(arguments), arguments.days_to_keep))


def _run_stream(arguments: Namespace) -> None:
    """Run a streaming job that updates a live table as feed files arrive."""
    loader = _build_loader(arguments)

    def read_streams(*feed_names: str) -> list[DataFrame]:
        return [
            read_feed(loader.raw.spark, name, f"{arguments.landing}/{name}")
            for name in feed_names
        ]

    match arguments.job:
        case "call-counts":
            job = jobs.count_calls
            inputs = read_streams("contactos_bot", "contactos_humano")
        case "best-calls":
            job = jobs.track_best_calls
            inputs = read_streams("contactos_bot", "contactos_humano")
        case "debts":
            job = jobs.merge_debts
            inputs = read_streams("tran_deuda_raw")
        case _:
            context = jobs.AttributionContext.condense(loader.facts)
            job = jobs.attribute_receipts
            inputs = [*read_streams("pagos_raw"), context]
    job(*inputs, loader.warehouse, arguments.every).awaitTermination()


def _register_file(arguments: Namespace) -> None:
    """Add a portfolio file to the calendar table."""
    portfolio = PortfolioFile(
        **{
            field.name: getattr(arguments, field.name)
            for field in fields(PortfolioFile)
        }
    )
    added = register_file(_get_calendar_table(arguments), portfolio, arguments.today)
    print(f"{portfolio.archivo} {'was added' if added else 'exists already'}")


def _close_files(arguments: Namespace) -> None:
    """Set the close date of the portfolio files that match a pattern."""
    close_date = arguments.date or arguments.today
    print(
        f"{close_files(_get_calendar_table(arguments), arguments.pattern, close_date, arguments.today)} files changed"
    )


def _list_queries(arguments: Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _run_query(arguments: Namespace) -> None:
    """Run a named query against the warehouse if one is given, otherwise against the raw feeds."""
    today = arguments.today
    settings = Settings(today, today, arguments.history_start, arguments.warehouse)
    query = get_named_queries()[arguments.name]
    query_params = inspect.signature(query).parameters
    options = {
        name: value
        for name in QUERY_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    if arguments.first or arguments.last:
        options["period"] = Period(arguments.first, arguments.last or today)
    elif arguments.date:
        options |= (
            {"day": arguments.date}
            if "day" in query_params
            else {"period": Period.day(arguments.date)}
        )
    if unsupported_options := sorted(options.keys() - query_params.keys()):
        raise SystemExit(
            f"{arguments.name} takes no {' and no '.join(unsupported_options)}"
        )
    _write_or_show(
        query(_get_spark_session(), arguments.source, settings, **options), arguments
    )


def _publish_views(arguments: Namespace) -> None:
    """Register the staged tables and the dashboard view in the Spark catalog so other sessions can query them."""
    print(
        *publish_views(
            Warehouse(_get_spark_session(), arguments.warehouse),
            arguments.as_of,
            arguments.database,
        ),
        sep="\n",
    )


def _run_sql(arguments: Namespace) -> None:
    """Run a Spark SQL statement against the warehouse views."""
    register_views(_build_loader(arguments).facts)
    _write_or_show(_get_spark_session().sql(arguments.statement), arguments)


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        df.write.format(arguments.format).option("header", True).save(arguments.output)
    else:
        _show(df)
