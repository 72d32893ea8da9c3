"""Base DataFrames for loads, quality checks and reports, read from staged tables or derived from the raw feeds."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.dates import UNBOUNDED_PERIOD, Period, utc_day
from dunlin.operators.joins import lookup_join, prefilter_by_keys
from dunlin.operators.ranking import keep_first
from dunlin.operators.sizing import repartition_if_large
from dunlin.plans import history
from dunlin.quality.totals import CONTACT_CHECKS, DEBT_CHECKS, PAYMENT_CHECKS
from dunlin.settings import Settings
from dunlin.sources.raw import RawInputs
from dunlin.sources.scratch import materialize
from dunlin.sources.warehouse import Warehouse
from dunlin.stages import (
    assignments,
    calendar,
    calls,
    contacts,
    debts,
    homologation,
    payments,
)


class Facts:
    """Lazy DataFrames that apply the stage transformations to the raw feeds.

    Each does only the work its consumers need: row numbering and ranking are skipped for reports that only count
    rows, and deduplication is skipped for existence checks.
    """

    def __init__(self, raw: RawInputs, today: date):
        self.raw = raw
        self.today = today

    @cached_property
    def calendar(self) -> DataFrame:
        """The raw calendar, without derived columns."""
        return self.raw["calendario"]

    @cached_property
    def derived_calendar(self) -> DataFrame:
        return calendar.derive_calendar(self.calendar, self.today)

    @cached_property
    def assignments(self) -> DataFrame:
        """One row per client, account and portfolio."""
        return assignments.assigned_accounts(
            self.raw["asignacion_raw"], self.calendar, self.today
        )

    @cached_property
    def cases(self) -> DataFrame:
        """One representative assignment per client and portfolio."""
        return assignments.client_cases(
            self.raw["asignacion_raw"], self.calendar, self.today
        )

    def cases_during(self, period: Period) -> DataFrame:
        """Return the cases that are open during the period and can match its calls."""
        return contacts.filter_open_cases(self.cases, period)

    @cached_property
    def listings(self) -> DataFrame:
        """The valid raw rows from the debt files."""
        return debts.filter_valid_listings(self.raw["tran_deuda_raw"])

    @cached_property
    def debts(self) -> DataFrame:
        """One enriched row per debt key."""
        return debts.stage_debts(
            self.raw["tran_deuda_raw"], self.assignments, self.calendar, numbered=False
        )

    def debt_sightings(
        self, period: Period = UNBOUNDED_PERIOD, *, hindsight: bool = True
    ) -> DataFrame:
        """Return each account's debt dates in the period, with assignment and measurability. May contain duplicates.

        With `hindsight=False`, include only debts that had been loaded by the end of their debt date.
        """
        return debts.daily_account_measurability(
            debts.listed_months(_filter_by_debt_date(self.listings, period, hindsight)),
            self.assignments,
        )

    @cached_property
    def calls(self) -> DataFrame:
        """One row per valid call."""
        return calls.unify_calls(
            self.raw["contactos_bot"], self.raw["contactos_humano"]
        )

    def calls_in(self, period: Period) -> DataFrame:
        return self.calls.filter(period.holds_instant("timestamp_gestion"))

    @property
    def mappings(self) -> list[DataFrame]:
        return [
            self.raw[name]
            for name in ("homologa_bot", "homologa_humano", "homologa_usuario")
        ]

    def homologate(self, unified_calls: DataFrame) -> DataFrame:
        return homologation.homologate(unified_calls, *self.mappings)

    def contacts_in(self, period: Period = UNBOUNDED_PERIOD) -> DataFrame:
        """Return the contact stage's output for the period."""
        return contacts.stage_contacts(
            self.calls, self.cases, self.debt_sightings(period), period
        )

    def contact_days(
        self, *extra_aggs: Column, period: Period = UNBOUNDED_PERIOD
    ) -> DataFrame:
        """Aggregate calls by client, day, channel and active portfolio."""
        daily_totals = contacts.call_days(self.calls_in(period), *extra_aggs)
        return contacts.with_portfolios(
            repartition_if_large(daily_totals, "cod_luna"), self.cases_during(period)
        )

    def flagged_contact_days(self, period: Period = UNBOUNDED_PERIOD) -> DataFrame:
        """Return daily contact totals with counts of first calls (`primeras`) and best calls (`mejores`)."""
        daily_totals = self.contact_days(
            F.min("timestamp_gestion").alias("begins"), period=period
        )
        first_channel = "min_by(canal_origen, struct(begins, canal_origen)) OVER (PARTITION BY cod_luna, fecha_gestion)"
        return daily_totals.selectExpr(
            "*", f"bigint(canal_origen = {first_channel}) AS primeras", "1L AS mejores"
        )

    @cached_property
    def measured_contact_days(self) -> DataFrame:
        """`flagged_contact_days` with the count of measurable calls (`medibles`)."""
        daily_totals = repartition_if_large(
            self.flagged_contact_days(), *calls.CLIENT_DAY
        )
        daily_totals = contacts.with_measurability(daily_totals, self.debt_sightings())
        return daily_totals.withColumn(
            "medibles", F.expr("if(es_gestion_medible, total_gestiones, 0)")
        )

    def call_history(self, period: Period = UNBOUNDED_PERIOD) -> payments.CallHistory:
        """Return the candidate calls for attributing the period's payments, with no lookback limit."""
        return payments.CallHistory(
            self.calls_in(Period(last=period.last)), calls.TIEBREAK_ORDER
        )

    @cached_property
    def bills(self) -> DataFrame:
        """The bill, account and load time of every debt. May contain duplicates."""
        return self.listings

    @cached_property
    def debt_days(self) -> DataFrame:
        """The date of every debt. May contain duplicates."""
        return self.listings.select("fecha_deuda")

    @cached_property
    def received_payments(self) -> DataFrame:
        """Payments aggregated by bill and day, including those that match no portfolio."""
        return self.received_payments_in(UNBOUNDED_PERIOD)

    def received_payments_in(self, period: Period) -> DataFrame:
        """Return `received_payments` for the period, with the date filter pushed down to the scan."""
        return payments.aggregate_daily_payments(
            self.raw["pagos_raw"].filter(period.holds_instant("fecha_pago"))
        )

    @cached_property
    def traced_payments(self) -> DataFrame:
        """The payments that match a portfolio, with their client."""
        return payments.join_payments_to_assignments(
            self.received_payments,
            payments.build_bill_assignments(self.bills, self.assignments),
        )

    def sightings_and_payments(self) -> tuple[DataFrame, DataFrame]:
        """Return all `debt_sightings` and `traced_payments` from a single scan of the debts."""
        bills = materialize(debts.listed_months(self.listings, "nro_documento"))
        matched_payments = payments.join_payments_to_assignments(
            self.received_payments,
            payments.build_bill_assignments(bills, self.assignments),
        )
        return (
            debts.daily_account_measurability(bills, self.assignments),
            matched_payments,
        )

    @cached_property
    def payments(self) -> DataFrame:
        """`traced_payments` with attribution and scores."""
        return self.derive_payments(UNBOUNDED_PERIOD)

    def payments_in(self, period: Period) -> DataFrame:
        """Return the attributed payments for the period."""
        return self.payments if period.is_everything else self.derive_payments(period)

    def derive_payments(self, period: Period, *, hindsight: bool = True) -> DataFrame:
        """Apply the payment stage to the period's raw payments.

        A period touches only a small part of the history, so each input is prefiltered before it is shuffled: bills
        by the period's payments, assignments by those bills, and calls by the paying clients.
        """
        daily_payments = self.received_payments_in(period)
        bills = self.bills
        assigned_accounts = self.assignments
        if period.first:
            paid_bills = prefilter_by_keys(
                bills, daily_payments.select("nro_documento")
            ).groupBy("nro_documento", "cod_cuenta")
            bills = materialize(paid_bills.agg(F.min("creado_el").alias("creado_el")))
            assigned_accounts = prefilter_by_keys(
                assigned_accounts, bills.select("cod_cuenta")
            )
        bill_assignments = payments.build_bill_assignments(
            bills, assigned_accounts, hindsight=hindsight
        )
        return payments.stage_payments(
            daily_payments, bill_assignments, self.call_history(period)
        )

    def debts_per_load(self, period: Period) -> DataFrame:
        """Return the debts for each load date in the period, as delivered on that date."""
        raw_debts = self.raw["tran_deuda_raw"].filter(period.holds_instant("creado_el"))
        return debts.debts_per_load(raw_debts, self.assignments, self.calendar)

    def debts_loaded_in(self, period: Period) -> DataFrame:
        """Return the debts last loaded in the period. Earlier rows can't be their latest version and are skipped."""
        raw_debts = self.raw["tran_deuda_raw"].filter(
            Period(period.first).holds_instant("creado_el")
        )
        staged_debts = debts.stage_debts(
            raw_debts, self.assignments, self.calendar, numbered=False
        )
        return staged_debts.filter(period.holds("fecha_proceso"))

    def debt_deliveries(self, period: Period) -> DataFrame:
        """Count the deliveries of each debt key in the period, including keys without a valid date."""
        return debts.count_deliveries(
            self.raw["tran_deuda_raw"].filter(period.holds_instant("creado_el"))
        )

    def debt_check_totals(self, period: Period) -> DataFrame:
        """Return partial aggregates that sum to the quality check totals for the period's debts."""
        return DEBT_CHECKS.measure(self.debts_loaded_in(period))

    def contact_check_totals(self, period: Period) -> DataFrame:
        return CONTACT_CHECKS.measure(self.contacts_in(period))

    def payment_check_totals(self, period: Period) -> DataFrame:
        return PAYMENT_CHECKS.measure(self.payments_in(period))

    def shared(self, period: Period = UNBOUNDED_PERIOD) -> Facts:
        """Return equivalent facts that compute shared intermediate results once, for jobs that need all stages.

        For a bounded period, the stages share little and it is cheaper for each to push its own filters to the scan.
        """
        return _SharedFacts(self.raw, self.today) if period.is_everything else self


class _SharedFacts(Facts):
    @cached_property
    def assignments(self) -> DataFrame:
        return materialize(super().assignments)

    @cached_property
    def cases(self) -> DataFrame:
        return keep_first(
            self.assignments,
            ["cod_luna", "archivo"],
            [F.asc_nulls_last("creado_el"), "cod_cuenta"],
        )

    @cached_property
    def _audited_debts(self) -> DataFrame:
        return materialize(
            debts.stage_debts_with_delivery_counts(
                self.raw["tran_deuda_raw"], self.assignments, self.calendar
            )
        )

    @cached_property
    def debts(self) -> DataFrame:
        return self._audited_debts.filter("fecha_deuda IS NOT NULL").drop("entregas")

    def debt_deliveries(self, period: Period) -> DataFrame:
        return (
            self._audited_debts
            if period.is_everything
            else super().debt_deliveries(period)
        )

    @cached_property
    def bills(self) -> DataFrame:
        return self.debts

    def debt_sightings(
        self, period: Period = UNBOUNDED_PERIOD, *, hindsight: bool = True
    ) -> DataFrame:
        return _filter_by_debt_date(self.debts, period, hindsight)

    def debts_loaded_in(self, period: Period) -> DataFrame:
        return self.debts.filter(period.holds("fecha_proceso"))

    @cached_property
    def payments(self) -> DataFrame:
        return materialize(super().payments)

    @cached_property
    def traced_payments(self) -> DataFrame:
        return self.payments

    def shared(self, period: Period = UNBOUNDED_PERIOD) -> Facts:
        return self


class StagedFacts(Facts):
    """Facts read from warehouse tables where available, and otherwise derived from the raw feeds."""

    def __init__(self, raw: RawInputs, today: date, warehouse: Warehouse):
        super().__init__(raw, today)
        self.warehouse = warehouse

    @cached_property
    def calendar(self) -> DataFrame:
        """The latest record for each file across the raw and stored calendars."""
        raw_calendar = self.raw["calendario"]
        table = self.warehouse.calendar
        if not table.days():
            return raw_calendar
        return keep_first(
            raw_calendar.union(table.read().select(*raw_calendar.columns)),
            ["archivo"],
            [F.desc("fecha_actualizacion")],
        )

    @cached_property
    def assignments(self) -> DataFrame:
        return self.warehouse.assignments.read()

    @cached_property
    def cases(self) -> DataFrame:
        # Portfolios usually close long after their accounts are staged, so take the close date from the calendar.
        primary_accounts = self.assignments.filter("flag_cliente_unico = 1").drop(
            "fecha_cierre"
        )
        primary_accounts = lookup_join(
            primary_accounts,
            self.calendar.select("archivo", "fecha_cierre"),
            ["archivo"],
            "inner",
        )
        # Deduplicate, since an account added by a reload can share row number 1 with an existing account.
        return keep_first(
            primary_accounts,
            ["cod_luna", "archivo", "fecha_cierre"],
            ["fecha_carga", "cod_cuenta"],
        )

    def cases_during(self, period: Period) -> DataFrame:
        cases = super().cases_during(period)
        if not period.first:
            return cases
        # The manually maintained calendar is small. Literal file names push down to the scan to skip closed portfolios.
        active_files = (
            contacts.filter_open_cases(self.calendar, period)
            .select("archivo")
            .collect()
        )
        return cases.filter(F.col("archivo").isin([name for (name,) in active_files]))

    @cached_property
    def debts(self) -> DataFrame:
        return self.warehouse.debts.read()

    def debt_sightings(
        self, period: Period = UNBOUNDED_PERIOD, *, hindsight: bool = True
    ) -> DataFrame:
        return _filter_by_debt_date(
            self.warehouse.debts.read(period), period, hindsight
        )

    def sightings_and_payments(self) -> tuple[DataFrame, DataFrame]:
        return self.debts, self.payments

    def debts_loaded_in(self, period: Period) -> DataFrame:
        return history.debts_loaded_in(self.warehouse.debts, period)

    def contacts_in(self, period: Period = UNBOUNDED_PERIOD) -> DataFrame:
        return self.warehouse.contacts.read(period)

    def contact_days(
        self, *extra_aggs: Column, period: Period = UNBOUNDED_PERIOD
    ) -> DataFrame:
        group_keys = [*calls.CLIENT_DAY, "canal_origen", *contacts.PORTFOLIO_DEFAULTS]
        return (
            self.contacts_in(period)
            .groupBy(*group_keys)
            .agg(*contacts.day_totals(), *extra_aggs)
        )

    def flagged_contact_days(self, period: Period = UNBOUNDED_PERIOD) -> DataFrame:
        return self.contact_days(*_flag_counts(), period=period)

    def flagged_client_days(self, period: Period = UNBOUNDED_PERIOD) -> DataFrame:
        """Return `flagged_contact_days` aggregated across each client's portfolios."""
        return contacts.call_days(self.contacts_in(period), *_flag_counts())

    @cached_property
    def measured_contact_days(self) -> DataFrame:
        return self.flagged_contact_days()

    def call_history(self, period: Period = UNBOUNDED_PERIOD) -> payments.CallHistory:
        # For months before the period, only each client's latest call can affect attribution.
        candidate_calls = self.warehouse.contacts.read(
            Period(period.whole_months().first, period.last)
        )
        if period.first:
            prior_calls = history.LAST_CALLS.of(
                self.warehouse.contacts, period.earlier_months()
            ).drop("mes")
            candidate_calls = prior_calls.union(
                candidate_calls.select(*prior_calls.columns)
            )
        return payments.CallHistory(candidate_calls, history.STAGED_CALL_ORDER)

    @cached_property
    def bills(self) -> DataFrame:
        return history.BILLS.of(self.warehouse.debts)

    @cached_property
    def debt_days(self) -> DataFrame:
        return self.debts.select("fecha_deuda")

    @cached_property
    def traced_payments(self) -> DataFrame:
        return self.payments

    @cached_property
    def payments(self) -> DataFrame:
        return self.warehouse.payments.read()

    def payments_in(self, period: Period) -> DataFrame:
        return self.warehouse.payments.read(period)

    def debt_check_totals(self, period: Period) -> DataFrame:
        return DEBT_CHECKS.stored(self.warehouse.debts, period)

    def contact_check_totals(self, period: Period) -> DataFrame:
        return CONTACT_CHECKS.stored(self.warehouse.contacts, period)

    def payment_check_totals(self, period: Period) -> DataFrame:
        return PAYMENT_CHECKS.stored(self.warehouse.payments, period)

    def shared(self, period: Period = UNBOUNDED_PERIOD) -> Facts:
        return self


def open_facts(spark: SparkSession, source_dir: str, settings: Settings) -> Facts:
    """Return facts backed by the configured warehouse, or by the raw feeds alone if none is configured."""
    raw = RawInputs(spark, source_dir)
    if settings.warehouse_dir is None:
        return Facts(raw, settings.today)
    return StagedFacts(raw, settings.today, Warehouse(spark, settings.warehouse_dir))


def _flag_counts() -> list[Column]:
    return [
        F.expr("count_if(es_primera_gestion_dia) AS primeras"),
        F.expr(
            "count_if(es_mejor_gestion_bot_dia OR es_mejor_gestion_humano_dia) AS mejores"
        ),
        F.expr("count_if(es_gestion_medible) AS medibles"),
    ]


def _filter_by_debt_date(df: DataFrame, period: Period, hindsight: bool) -> DataFrame:
    period_debts = df.filter(period.holds("fecha_deuda"))
    return (
        period_debts
        if hindsight
        else period_debts.filter(utc_day("creado_el") <= F.col("fecha_deuda"))
    )
