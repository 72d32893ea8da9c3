"""Loads for the four stages: filter the input, transform it, add audit columns, write the rows and log the result."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import UNBOUNDED_PERIOD, Period, utc_day_sql
from dunlin.functions.labels import first_match
from dunlin.operators.groups import GroupedRows
from dunlin.operators.joins import prefilter_by_keys
from dunlin.operators.merge import take
from dunlin.plans import history
from dunlin.plans.facts import Facts, StagedFacts
from dunlin.plans.run_log import WHOLE_RUN, StepOutcome, RunLog
from dunlin.quality.totals import CONTACT_CHECKS, DEBT_CHECKS, PAYMENT_CHECKS
from dunlin.reports.contacts import load_summary as contact_summary
from dunlin.reports.debts import load_summary as debt_summary
from dunlin.reports.payments import load_summary as payment_summary
from dunlin.sources.raw import RawInputs
from dunlin.sources.scratch import materialize, scratch_root, scratch_scope
from dunlin.sources.table import WriteResult, Table
from dunlin.sources.warehouse import Warehouse
from dunlin.stages.assignments import delivered_file_name, stage_assignments
from dunlin.stages.calls import selected_channels
from dunlin.stages.contacts import stage_contacts_sharded, stage_contacts_lite
from dunlin.stages.debts import debt_sharding, debts_per_load, stage_debts

# Stage names used in logs and reports, in execution order.
ASSIGNMENT_STAGE, DEBT_STAGE, CONTACT_STAGE, PAYMENT_STAGE = STAGES = [
    "ASIGNACION",
    "DEUDAS",
    "GESTIONES",
    "PAGOS",
]
CONTACT_LITE_STAGE = "GESTIONES_LITE"

# For a debt delivered on multiple days, the columns taken from its latest and earliest deliveries.
FROM_LAST_DELIVERY = (
    "monto_exigible",
    "monto_gestionable",
    "monto_medible",
    "fecha_proceso",
)
FROM_FIRST_DELIVERY = (
    "creado_el",
    "tipo_activacion",
    "cod_luna",
    "archivo_cartera",
    "tipo_cartera",
    "segmento_gestion",
    "fecha_trandeuda",
    "es_gestionable",
    "es_medible",
    "con_calendario",
)


@dataclass(frozen=True)
class Loader:
    """Loads raw feeds into a warehouse. Every load can be rerun without creating duplicates.

    A bounded period runs an incremental load, which deletes nothing. An unbounded period runs a full refresh, which
    is equivalent to loading an empty table except that retained rows keep their load time and balances. `restate`
    applies the same refresh to a single period, repairing rows staged while an upstream stage was incomplete.

    Attributes:
        today: The reference date for evaluating due dates.
        hindsight: If false, load each day point-in-time, ignoring input that arrived after its daily run.
        from_raw: Derive upstream stages from the raw feeds instead of reading their tables, so that a stage can be
            loaded independently.
        closes: After each debt, contact or payment load, store its quality check totals and add its business
            summary to the result and the run log. Can be disabled for loads into temporary tables.
    """

    raw: RawInputs
    warehouse: Warehouse
    today: date
    hindsight: bool = True
    from_raw: bool = False
    closes: bool = True

    @property
    def facts(self) -> Facts:
        """A fresh view of the inputs, including data written by earlier loads."""
        return (
            Facts(self.raw, self.today)
            if self.from_raw
            else StagedFacts(self.raw, self.today, self.warehouse)
        )

    def assignments(
        self, period: Period = UNBOUNDED_PERIOD, *, file_filter: str | None = None
    ) -> WriteResult:
        """Load the portfolio files that open in the period, optionally only those whose name contains `file_filter`.

        Existing accounts keep their attributes and balances. Closed accounts are reactivated only via `file_filter`.
        """
        with self.step(
            ASSIGNMENT_STAGE,
            period,
            self.warehouse.assignments,
            archivo_filter=file_filter,
        ) as outcome:
            calendar = self.facts.calendar.filter(period.holds("fecha_asignacion"))
            raw_assignments, process_date = self.raw["asignacion_raw"], F.col(
                "fecha_asignacion"
            )
            if file_filter:
                raw_assignments, process_date = raw_assignments.filter(
                    F.col("archivo").contains(file_filter)
                ), F.lit(self.today)
            if period.is_one_day:
                # A day has few files. Their literal names push down to the scan, which skips all other files.
                file_names = [
                    name for (name,) in calendar.select(delivered_file_name()).collect()
                ]
                raw_assignments = raw_assignments.filter(
                    F.col("archivo").isin(file_names)
                )
                outcome.message = (
                    ", ".join(sorted(file_names)) or "no portfolio opens on this date"
                )
            batch = _with_audit_columns(
                stage_assignments(raw_assignments, calendar, self.today), process_date
            )
            if _is_full_load(period, file_filter):
                outcome.changes = self.warehouse.assignments.merge(
                    batch, within=UNBOUNDED_PERIOD, restating=True
                )
            else:
                update_exprs = take("fecha_proceso", "fecha_actualizacion") | (
                    take("estado_cartera") if file_filter else {}
                )
                outcome.changes = self.warehouse.assignments.merge(
                    batch, update=update_exprs
                )
        return outcome.changes

    def debts(
        self,
        period: Period = UNBOUNDED_PERIOD,
        *,
        file_filter: str | None = None,
        restate: bool = False,
    ) -> WriteResult:
        """Load the debt rows that arrived in the period, regardless of file date, optionally filtered by file name.

        The result doesn't depend on the order in which days are loaded. Sequence numbers span all of an account's
        stored debts, so a backdated debt renumbers the ones after it.
        """
        table = self.warehouse.debts
        with self.step(
            DEBT_STAGE, period, table, archivo_filter=file_filter
        ) as outcome:
            facts, raw_debts = self.facts, self.raw["tran_deuda_raw"].filter(
                period.holds_instant("creado_el")
            )
            if file_filter:
                raw_debts = raw_debts.filter(F.col("archivo").contains(file_filter))
            assigned_accounts, calendar = facts.assignments, facts.calendar
            if period.first:
                assigned_accounts = prefilter_by_keys(
                    assigned_accounts, raw_debts.select("cod_cuenta")
                )
            is_full_refresh = _is_full_load(period, file_filter) or not table.days()
            sharding = debt_sharding(raw_debts) if is_full_refresh else None
            debts = stage_debts(
                raw_debts,
                assigned_accounts,
                calendar,
                hindsight=self.hindsight,
                numbered=is_full_refresh,
                lots=sharding,
            )
            batch = _with_audit_columns(debts, F.col("fecha_proceso"))
            if is_full_refresh:
                outcome.changes = table.merge(
                    batch, within=UNBOUNDED_PERIOD, restating=True, lots=sharding
                )
            else:
                outcome.changes = self._merge_debts(batch, restate)
            if self.closes:
                DEBT_CHECKS.store(table)
                history.LOAD_DAYS.renew(table)
                _report(
                    outcome,
                    debt_summary(
                        debts_per_load(raw_debts, assigned_accounts, calendar),
                        calendar,
                        period,
                    ),
                )
        return outcome.changes

    def contacts(
        self,
        period: Period = UNBOUNDED_PERIOD,
        *,
        channel: str | None = None,
        restate: bool = False,
    ) -> WriteResult:
        """Upsert the period's calls for one or both channels, with monthly metrics through the period's end date."""
        table = self.warehouse.contacts
        with self.step(CONTACT_STAGE, period, table, canal=channel) as outcome:
            staged = self._staged_contacts(period, channel, calls_until=period.last)
            channel_scope = _channel_filter(channel) if channel else True
            restate_scope = channel_scope if restate or period.is_everything else None
            # A skewed client-day key spans many tasks, so it wouldn't be co-located with its stored rows in one shard.
            sharding = (
                None
                if staged.crowded is not None and table.days(period)
                else staged.lots
            )
            outcome.changes = table.merge(
                staged.rows, within=period, restating=restate_scope, lots=sharding
            )
            self._close_contacts(period, channel, outcome)
        return outcome.changes

    def replace_contacts(
        self, period: Period, *, channel: str | None = None
    ) -> WriteResult:
        """Overwrite the period's contacts for one or both channels, computing metrics over all available calls.

        Unlike a merge, this also removes rows with stale keys, such as those of a client who was assigned after the
        previous load.
        """
        with self.step(
            CONTACT_STAGE,
            period,
            self.warehouse.contacts,
            canal=channel,
            reemplazo=True,
        ) as outcome:
            batch = self._staged_contacts(period, channel, calls_until=None).rows
            _replace_calls(self.warehouse.contacts, batch, period, channel, outcome)
            self._close_contacts(period, channel, outcome)
        return outcome.changes

    def contacts_lite(
        self, period: Period = UNBOUNDED_PERIOD, *, channel: str | None = None
    ) -> WriteResult:
        """Overwrite the period in the fallback contact table, which doesn't depend on assignments or debts."""
        with self.step(
            CONTACT_LITE_STAGE, period, self.warehouse.contacts_lite, canal=channel
        ) as outcome:
            facts = self.facts
            calls = facts.calls.filter(_channel_filter(channel))
            batch = _with_audit_columns(
                stage_contacts_lite(calls, facts.calendar, period),
                F.col("fecha_gestion"),
            )
            _replace_calls(
                self.warehouse.contacts_lite, batch, period, channel, outcome
            )
        return outcome.changes

    def payments(
        self, period: Period = UNBOUNDED_PERIOD, *, restate: bool = False
    ) -> WriteResult:
        """Upsert the period's payments, recomputing attribution for those already stored."""
        table = self.warehouse.payments
        with self.step(PAYMENT_STAGE, period, table) as outcome:
            if not self.from_raw:
                history.BILLS.renew(self.warehouse.debts)
                if period.first:
                    history.LAST_CALLS.renew(
                        self.warehouse.contacts, period.earlier_months()
                    )
            batch = _with_audit_columns(
                self.facts.derive_payments(period, hindsight=self.hindsight),
                F.col("fecha_pago"),
            )
            restate_scope = True if restate or period.is_everything else None
            outcome.changes = table.merge(batch, within=period, restating=restate_scope)
            if self.closes:
                PAYMENT_CHECKS.store(table)
                if days := [
                    day
                    for day in (period.first, *table.days(period), period.last)
                    if day
                ]:
                    _report(
                        outcome,
                        payment_summary(table.read(period), Period(days[0], days[-1])),
                    )
        return outcome.changes

    def whole_run(
        self, period: Period, **parameters: object
    ) -> AbstractContextManager[StepOutcome]:
        """Return the `step` context manager for a run of all four stages."""
        target_tables = (
            self.warehouse.assignments,
            self.warehouse.debts,
            self.warehouse.contacts,
            self.warehouse.payments,
        )
        return self.step(WHOLE_RUN, period, *target_tables, **parameters)

    @contextmanager
    def step(
        self,
        stage_name: str,
        period: Period,
        *target_tables: Table,
        **parameters: object,
    ) -> Iterator[StepOutcome]:
        """Run a block as a logged step for the period, locking its target tables and removing scratch data on exit.

        Fails before anything is logged or written if another writer has locked one of the tables, or if running on a
        cluster without a shared scratch directory.
        """
        scratch_root(self.raw.spark)
        mode = (
            "FULL"
            if _is_full_load(period, parameters.get("archivo_filter"))
            else "INCREMENTAL"
        )
        parameters = {"modo_ejecucion": mode, "desde": period.first, **parameters}
        with ExitStack() as locks, scratch_scope():
            for table in target_tables:
                locks.enter_context(table.writing())
            with RunLog(self.warehouse.run_log).step(
                stage_name, period.last or self.today, **parameters
            ) as outcome:
                yield outcome

    def _merge_debts(self, batch: DataFrame, restate: bool) -> WriteResult:
        table = self.warehouse.debts
        is_first_delivery = f"{utc_day_sql('incoming.creado_el')} {'<=' if restate else '<'} {utc_day_sql('stored.creado_el')}"
        is_last_delivery = "incoming.fecha_proceso >= stored.fecha_proceso"
        update_exprs = take(*FROM_FIRST_DELIVERY, when=is_first_delivery) | take(
            *FROM_LAST_DELIVERY, when=is_last_delivery
        )
        if not self.hindsight:
            # Each day's flags reflect the assignments known at the time, so recompute amounts from the retained flags.
            for amount_col, flag_col in (
                ("monto_gestionable", "es_gestionable"),
                ("monto_medible", "es_medible"),
            ):
                update_exprs[amount_col] = (
                    f"if({update_exprs[flag_col]}, {update_exprs['monto_exigible']}, 0)"
                )
        batch = materialize(
            batch.withColumn("secuencia_activacion", F.lit(None).cast("long"))
        )
        history.BILLS.renew(table)
        sequence_updates = history.compute_debt_sequence(
            table, batch, is_first_delivery
        )
        return table.merge(
            batch,
            update=update_exprs | take("fecha_actualizacion"),
            corrections=sequence_updates,
        )

    def _close_contacts(
        self, period: Period, channel: str | None, outcome: StepOutcome
    ) -> None:
        if self.closes:
            CONTACT_CHECKS.store(self.warehouse.contacts)
            daily_totals = StagedFacts(
                self.raw, self.today, self.warehouse
            ).flagged_client_days(period)
            _report(
                outcome,
                contact_summary(
                    daily_totals.filter(_channel_filter(channel)), per_client=True
                ),
            )

    def _staged_contacts(
        self, period: Period, channel: str | None, calls_until: date | None
    ) -> GroupedRows:
        facts = self.facts
        # Always read both channels, since the day's first call can come from either.
        calls = facts.calls_in(Period(last=calls_until))
        debts = facts.debt_sightings(period, hindsight=self.hindsight)
        # On the last day with calls, full-month metrics equal month-to-date metrics and are cheaper to compute.
        is_cutoff_day = period.is_one_day and calls_until == period.last
        cases = facts.cases_during(period.whole_months())
        staged = stage_contacts_sharded(
            calls, cases, debts, period, hindsight=self.hindsight or is_cutoff_day
        )
        return staged.map(
            lambda df: _with_audit_columns(
                df.filter(_channel_filter(channel)), F.col("fecha_gestion")
            )
        )


def with_merge_action(df: DataFrame, since: datetime) -> DataFrame:
    """Add `accion`, marking each staged row as inserted, updated or untouched since the given timestamp."""
    actions = {
        "NUEVO": F.col("fecha_carga") >= since,
        "ACTUALIZADO": F.col("fecha_actualizacion") >= since,
    }
    return df.withColumn("accion", first_match(actions, "INTACTO"))


def _report(outcome: StepOutcome, summary: DataFrame) -> None:
    """Collect a summary (one or two rows per loaded day) into the outcome, sorted by its leading key columns."""
    rows = sorted(summary.collect(), key=lambda row: row[:2])
    outcome.changes = replace(outcome.changes, summary=[row.asDict() for row in rows])


def _is_full_load(period: Period, file_filter: str | None) -> bool:
    return period.is_everything and not file_filter


def _channel_filter(channel: str | None) -> Column:
    return F.col("canal_origen").isin(selected_channels(channel))


def _with_audit_columns(df: DataFrame, process_date: Column) -> DataFrame:
    now = F.lit(datetime.now(UTC))
    return df.withColumns(
        {"fecha_proceso": process_date, "fecha_carga": now, "fecha_actualizacion": now}
    )


def _replace_calls(
    table: Table,
    batch: DataFrame,
    period: Period,
    channel: str | None,
    outcome: StepOutcome,
) -> None:
    outcome.changes = table.replace(batch, period, _channel_filter(channel))
    counts_by_channel = dict(
        table.read(period).groupBy("canal_origen").count().collect()
    )
    outcome.message = ", ".join(
        f"{name}: {counts_by_channel.get(name, 0)}"
        for name in selected_channels(channel)
    )
