"""Data quality suites for each stage. Every suite can be limited to a range of process dates.

With a warehouse, checks on staged rows use the totals persisted at load time. Raw inputs are always re-read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.dates import UNBOUNDED_PERIOD, Period
from dunlin.functions.numbers import percent, meets_pct_threshold
from dunlin.plans.facts import Facts
from dunlin.plans.loads import STAGES
from dunlin.quality import rules
from dunlin.quality.checks import PASS, WARN, evaluate, judge, measure, quality_gate
from dunlin.stages.assignments import classify, match_calendar


def check_assignments(facts: Facts, period: Period = UNBOUNDED_PERIOD) -> DataFrame:
    """Check raw assignments with the stage's derived columns added, before any rows are dropped or merged."""
    raw_assignments = facts.raw["asignacion_raw"].filter(
        period.holds_instant("creado_el")
    )
    return evaluate(
        classify(match_calendar(raw_assignments, facts.calendar, "left"), facts.today),
        rules.delivery_checks(),
    )


def check_debts(facts: Facts, period: Period = UNBOUNDED_PERIOD) -> DataFrame:
    """Check keys and file dates on raw debts, and flags and amounts on staged debts."""
    raw_results = evaluate(facts.debt_deliveries(period), rules.listing_checks())
    return raw_results.union(
        judge(facts.debt_check_totals(period), rules.debt_checks())
    )


def check_contacts(facts: Facts, period: Period = UNBOUNDED_PERIOD) -> DataFrame:
    """Check keys, domains and flags on staged contacts, and check calls after applying the mapping tables."""
    mapping_results = evaluate(
        facts.homologate(facts.calls_in(period)), rules.homologation_checks()
    )
    return judge(facts.contact_check_totals(period), rules.contact_checks()).union(
        mapping_results
    )


def check_payments(facts: Facts, period: Period = UNBOUNDED_PERIOD) -> DataFrame:
    """Check the staged payments, including their coverage of received payments."""
    received = facts.received_payments_in(period).selectExpr(
        "boolean(NULL) AS is_staged"
    )
    totals = facts.payment_check_totals(period), measure(
        received, [rules.payment_coverage()]
    )
    return judge(
        DataFrame.unionByName(*totals, allowMissingColumns=True), rules.payment_checks()
    )


def check_all(facts: Facts, period: Period = UNBOUNDED_PERIOD) -> DataFrame:
    """Run all four suites and apply the quality gate to their results."""
    facts, suites = facts.shared(period), [
        check_assignments,
        check_debts,
        check_contacts,
        check_payments,
    ]
    return quality_gate(
        {stage: suite(facts, period) for stage, suite in zip(STAGES, suites)}
    )


def coverage_figures(facts: Facts, period: Period = UNBOUNDED_PERIOD) -> DataFrame:
    """Return the counts, percentage and status for each of the two coverage checks."""
    in_period = period.holds("fecha_pago")
    debts = facts.debts_loaded_in(period).selectExpr(
        "true AS counts", "con_calendario AS covered"
    )
    received = facts.received_payments.filter(in_period).selectExpr(
        "true AS counts", "false AS covered"
    )
    payments = received.union(
        facts.traced_payments.filter(in_period).selectExpr("false", "true")
    )

    def compute_coverage(check_name: str, df: DataFrame, min_pct: int) -> DataFrame:
        totals = df.agg(
            F.count_if("counts").alias("total"),
            F.count_if("covered").alias("cubiertos"),
        )
        return totals.select(
            F.lit(check_name).alias("test_name"),
            "*",
            percent("cubiertos", "total").alias("pct_cobertura"),
            F.lit(min_pct).cast("long").alias("umbral"),
            F.when(meets_pct_threshold("cubiertos", "total", min_pct), PASS)
            .otherwise(WARN)
            .alias("resultado"),
        )

    calendar_coverage = compute_coverage(
        "TEST_COBERTURA_TRANDEUDA", debts, rules.MIN_CALENDAR_COVERAGE_PCT
    )
    return calendar_coverage.union(
        compute_coverage(
            "TEST_COBERTURA_CONTEXTO_CARTERA", payments, rules.MIN_PAYMENT_COVERAGE_PCT
        )
    )
