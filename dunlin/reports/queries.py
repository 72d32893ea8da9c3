"""Named report queries. They read the staged tables if a warehouse is configured, otherwise only the raw feeds.

A `period` filters debts by load date, and calls and payments by event date. It does not affect column values.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from dunlin.functions.dates import UNBOUNDED_PERIOD, Period
from dunlin.plans.facts import open_facts
from dunlin.plans.loads import Loader
from dunlin.reports import (
    calendar,
    calls,
    contacts,
    debts,
    drill_down,
    kpi,
    payments,
    portfolios,
    reach,
    recovery,
    spells,
)
from dunlin.reports.publishing import publish
from dunlin.settings import DEFAULTS, Settings
from dunlin.sources.raw import RawInputs
from dunlin.sources.warehouse import Warehouse
from dunlin.stages.calls import align_feeds


def kpi_due_buckets(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute seven KPIs per portfolio type, due bucket, day and channel, and register a temp view of the same name."""
    facts = open_facts(spark, source_dir, settings)
    kpi_df = kpi.due_bucket_indicators(kpi.dashboard_days(facts), facts.payments)
    kpi_df.createOrReplaceTempView("kpi_due_buckets")
    return kpi_df


def kpi_current_month(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    months: Sequence[date] = (),
    buckets: Sequence[str] = kpi.NEAREST_BUCKETS,
) -> DataFrame:
    """Return the main dashboard page in display order; defaults to this month and the four nearest due buckets."""
    facts = open_facts(spark, source_dir, settings)
    months = months or [settings.today]
    kpi_df = kpi.due_bucket_indicators(
        kpi.dashboard_days(facts, months), facts.payments
    )
    return kpi.dashboard_page(kpi_df, months, buckets)


def kpi_contactability_pivot(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the current month's highest contactability per due bucket, pivoted by portfolio type."""
    daily_df = kpi.dashboard_days(
        open_facts(spark, source_dir, settings), [settings.today]
    )
    return kpi.contactability_chart(kpi.due_bucket_indicators(daily_df), settings.today)


def kpi_portfolio_month(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute average KPIs and control totals per portfolio type and month."""
    kpi_df = kpi.due_bucket_indicators(
        kpi.dashboard_days(open_facts(spark, source_dir, settings))
    )
    return kpi.monthly_summary(kpi_df)


def calendar_status_view(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each portfolio's closing status, schedule status and client density."""
    return calendar.status_view(
        open_facts(spark, source_dir, settings).derived_calendar, settings.today
    )


def calendar_summary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the campaign calendar by portfolio type, by due range, by status and overall."""
    return calendar.summary(open_facts(spark, source_dir, settings).derived_calendar)


def portfolio_file_status(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify portfolio files as processed, pending or unknown, with their declared and received counts."""
    facts = open_facts(spark, source_dir, settings)
    return calendar.file_delivery_status(facts.calendar, facts.raw["asignacion_raw"])


def calendar_missing_debt_files(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find portfolios that can't be measured because the debt file for their measurement date is missing."""
    facts = open_facts(spark, source_dir, settings)
    return calendar.missing_debt_files(facts.calendar, facts.listings, settings.today)


def assignment_daily_summary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count assigned files, accounts and clients per opening date, with their average recovery target."""
    return portfolios.daily_summary(open_facts(spark, source_dir, settings).assignments)


def portfolio_overlap(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find clients assigned to two portfolios at the same time, whose calls therefore count in both."""
    facts = open_facts(spark, source_dir, settings)
    return portfolios.overlap(facts.cases, facts.calendar, settings.today)


def manageability_report(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize assigned and indebted clients, and measurable calls and amounts, by portfolio type and due category."""
    facts = open_facts(spark, source_dir, settings)
    return portfolios.manageability(facts.cases, facts.debts, facts.contact_days())


def collection_funnel(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each portfolio's clients by funnel stage: assigned, with debt, called, reached, promised and paid."""
    facts = open_facts(spark, source_dir, settings)
    debt_observations_df, traced_payments_df = facts.sightings_and_payments()
    return portfolios.funnel(
        facts.cases, debt_observations_df, facts.contact_days(), traced_payments_df
    )


def portfolio_daily_coverage(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily and cumulative counts of clients called for every day of a campaign."""
    facts = open_facts(spark, source_dir, settings)
    return portfolios.daily_coverage(facts.cases, facts.contact_days(), settings.today)


def debt_daily_dashboard(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Summarize debt per load date, with the shares that are manageable, measurable and covered by the calendar."""
    return debts.daily_dashboard(
        open_facts(spark, source_dir, settings).debts_loaded_in(period)
    )


def debt_calendar_matches(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Compare debt file dates with portfolio measurement dates to explain why debt is or isn't measurable."""
    return debts.calendar_matches(
        open_facts(spark, source_dir, settings).debts_loaded_in(period)
    )


def debt_file_coverage(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Report whether each debt file date is a portfolio measurement date and how much of its debt is measurable."""
    return debts.file_coverage(
        open_facts(spark, source_dir, settings).debts_loaded_in(period)
    )


def debt_rule_comparison(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Compare measurable debt per load date under the measurement-date rule and the legacy opening-date rule."""
    return debts.rule_comparison(
        open_facts(spark, source_dir, settings).debts_loaded_in(period)
    )


def debt_dates_without_calendar(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Find debt file dates that match no portfolio measurement date, with the affected files and amounts."""
    return debts.dates_without_calendar(
        open_facts(spark, source_dir, settings).debts_loaded_in(period)
    )


def debt_merge_statistics(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the debt rows inserted and updated by each load date's merge."""
    return debts.merge_statistics(
        open_facts(spark, source_dir, settings).raw["tran_deuda_raw"]
    )


def debt_bad_file_names(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find debt files whose file name date is missing, invalid or later than the load date."""
    return debts.bad_file_names(
        open_facts(spark, source_dir, settings).raw["tran_deuda_raw"]
    )


def debt_not_measurable_accounts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find assigned accounts that have debt but were missing from their portfolio's measurement-date file."""
    facts = open_facts(spark, source_dir, settings)
    return debts.unmeasured_accounts(facts.debts, facts.debt_days)


def debt_spells(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's debt episodes with a reactivation flag and a status of active, inactive or closed."""
    return spells.account_debt_episodes(
        open_facts(spark, source_dir, settings).listings, settings.today
    )


def approx_debt_quantiles(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Compute approximate quartiles and tail quantiles of debt amounts per month and portfolio type."""
    return debts.amount_quantiles(
        open_facts(spark, source_dir, settings).debts_loaded_in(period)
    )


def contact_channel_daily(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Summarize call volume, reach, effectiveness and promises per day and channel."""
    return calls.channel_daily(open_facts(spark, source_dir, settings).calls_in(period))


def operator_ranking(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Rank agents within each day by their effective call rate."""
    return calls.operator_ranking(
        open_facts(spark, source_dir, settings).calls_in(period)
    )


def promises_by_hour(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Aggregate promises to pay and promised amounts by channel and hour of day."""
    return calls.promises_by_hour(
        open_facts(spark, source_dir, settings).calls_in(period)
    )


def contact_effectiveness_breakdown(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Summarize calls, effectiveness and promises per channel by operator, response group and weekday, and overall."""
    return calls.effectiveness_breakdown(
        open_facts(spark, source_dir, settings).calls_in(period)
    )


def homologation_rates(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Compute the share of outcomes found in the mapping tables per day and channel, with an alert below 80 percent."""
    facts = open_facts(spark, source_dir, settings)
    return calls.homologation_rates(facts.homologate(facts.calls_in(period)))


def unmapped_values(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Find outcomes and agent names missing from the mapping tables, with their frequency and first occurrence."""
    facts = open_facts(spark, source_dir, settings)
    return calls.unmapped_values(facts.homologate(facts.calls_in(period)))


def contact_source_profile(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile row counts, valid IDs, clients and dates in both raw call feeds to troubleshoot a load."""
    facts = open_facts(spark, source_dir, settings)
    return calls.source_profile(
        align_feeds(facts.raw["contactos_bot"], facts.raw["contactos_humano"]),
        facts.calendar,
    )


def contact_feed_days(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows, valid IDs and clients per raw call feed and day, with the day's first and last call."""
    facts = open_facts(spark, source_dir, settings)
    return calls.feed_days(
        align_feeds(facts.raw["contactos_bot"], facts.raw["contactos_humano"])
    )


def contact_spot_check(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    day: date | None = None,
    size: int = 10,
) -> DataFrame:
    """Return the first calls of the process date with the portfolio files opening that day, to spot-check a load."""
    facts = open_facts(spark, source_dir, settings)
    return calls.sample_day_calls(
        facts.calls, facts.calendar, day or settings.process_date, size
    )


def best_contact_across_channels(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each client's best call per day, with bot and agent weights normalized to a common percentile scale."""
    return calls.best_across_channels(open_facts(spark, source_dir, settings).calls)


def approx_client_reach(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Upsert a period's client sketches, then estimate daily, monthly and total reach from all stored sketches."""
    calls_df = open_facts(spark, source_dir, settings).calls_in(period)
    table = Warehouse.open(spark, settings.warehouse_dir).table(reach.DAILY_REACH)
    table.merge(reach.daily_sketches(calls_df))
    return reach.estimate_reach(table.read())


def contact_daily_metrics(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize staged contacts per day: clients reached by channel, measurable calls and calls without a portfolio."""
    return contacts.daily_metrics(
        open_facts(spark, source_dir, settings).measured_contact_days
    )


def contact_portfolio_activity(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize calls, clients and promises per portfolio and channel, including those with no matching portfolio."""
    return contacts.portfolio_activity(
        open_facts(spark, source_dir, settings).contact_days()
    )


def top_clients_by_month(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    limit: int = 10,
) -> DataFrame:
    """Return the top-ranked clients per portfolio, channel and month."""
    return contacts.top_clients(
        open_facts(spark, source_dir, settings).contact_days(), limit
    )


def payment_attribution_summary(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Summarize monthly payments by type and effectiveness class, including how many follow a call."""
    return payments.attribution_summary(
        open_facts(spark, source_dir, settings).payments_in(period)
    )


def payment_portfolio_effectiveness(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Summarize collected amounts and attribution scores per portfolio type and due category."""
    return payments.portfolio_effectiveness(
        open_facts(spark, source_dir, settings).payments_in(period)
    )


def payment_lag_distribution(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Bin payments by days since the last call and compute each bin's share."""
    return payments.lag_distribution(
        open_facts(spark, source_dir, settings).payments_in(period)
    )


def unmatched_payments(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find payments that match no portfolio, and why; these plus staged payments reconcile to the total received."""
    facts = open_facts(spark, source_dir, settings)
    return payments.find_unmatched_payments(
        facts.received_payments, facts.bills, facts.assignments
    )


def operator_collections(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Rank operators within each month by the payment amounts attributed to their calls."""
    return payments.operator_collections(
        open_facts(spark, source_dir, settings).payments_in(period)
    )


def channel_cost_return(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly ROI and cost per call, contact and promise for the bot and agent channels."""
    facts = open_facts(spark, source_dir, settings)
    return payments.channel_roi(facts.calls, facts.payments, facts.raw["tarifa_canal"])


def promise_fulfilment(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each promise to pay with its subsequent payments and fulfilment status."""
    facts = open_facts(spark, source_dir, settings)
    return recovery.promise_fulfilment(
        facts.calls, facts.traced_payments, settings.today
    )


def recovery_vs_target(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare recovered amounts with manageable debt and the recovery target, per portfolio and arrears segment."""
    facts = open_facts(spark, source_dir, settings)
    return recovery.against_target(
        facts.assignments, facts.debts, facts.traced_payments
    )


def recovery_cohorts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build recovery curves per monthly cohort: amounts and paying clients by week since assignment."""
    facts = open_facts(spark, source_dir, settings)
    return recovery.cohorts(facts.cases, facts.traced_payments)


def calendar_by_date(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period | None = None,
) -> DataFrame:
    """Report the portfolio files opening, measured or in progress on each date; defaults to the full history."""
    return calendar.by_date(
        open_facts(spark, source_dir, settings).calendar, period or settings.history
    )


def debt_load_summary(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period | None = None,
) -> DataFrame:
    """Summarize the merged rows and metrics of each daily debt load in a period; defaults to the full history."""
    facts = open_facts(spark, source_dir, settings)
    period = period or settings.history
    return debts.load_summary(facts.debts_per_load(period), facts.calendar, period)


def contact_load_summary(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Summarize staged calls, clients, best calls and promised amounts per day and channel."""
    return contacts.load_summary(
        open_facts(spark, source_dir, settings).flagged_contact_days(period)
    )


def payment_load_summary(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period | None = None,
) -> DataFrame:
    """Summarize payment attribution per day and for the whole period; defaults to the full history."""
    period = period or settings.history
    return payments.load_summary(
        open_facts(spark, source_dir, settings).payments_in(period), period
    )


def measurable_effectiveness(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize measurable clients' call outcomes by portfolio type, segment and channel, on and after opening day."""
    facts = open_facts(spark, source_dir, settings)
    return contacts.measurable_effectiveness(
        facts.cases, facts.debt_sightings(), facts.contact_days()
    )


def publish_period_reports(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period | None = None,
) -> DataFrame:
    """Write eight debt, call and payment reports for a period (default: the past week) and return control totals."""
    period = period or Period(settings.today - timedelta(7), settings.today)
    return publish(
        open_facts(spark, source_dir, settings),
        Warehouse.open(spark, settings.warehouse_dir),
        period,
    )
