"""Declarative checks. All checks on a table are evaluated together, in a single pass over its rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.functions.labels import as_condition, bucketize
from dunlin.functions.numbers import percent, sum_columns
from dunlin.operators.groups import GroupedRows

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
MIN_SUCCESS_RATE = 95


@dataclass(frozen=True)
class Check:
    """A named data quality check that sums a per-row measure and derives a violation count from the total.

    Attributes:
        measure: Per-row value to sum. Nulls are ignored.
        per: Optional grouping columns. If set, the measure must sum to exactly 1 in each group, and the total is the
            number of groups where it doesn't.
        violations: Converts the total to a violation count.
        tolerated: Maximum number of violations that results in a warning rather than a failure.
    """

    name: str
    measure: Column
    per: tuple[str, ...] = ()
    violations: Callable[[Column], Column] = lambda total: total
    tolerated: int = 0


def no_rows_where(name: str, condition: Column | str, tolerated: int = 0) -> Check:
    """Build a check that counts each row matching the condition as a violation. A null condition is not a match."""
    return Check(name, as_condition(condition).cast("long"), tolerated=tolerated)


def one_of(name: str, column: str, allowed_values: Sequence[str]) -> Check:
    return no_rows_where(name, ~F.col(column).isin(list(allowed_values)))


def exactly_one(name: str, per: Sequence[str], where: str = "true") -> Check:
    """Build a check that exactly one row per group matches `where`. By default, this checks key uniqueness."""
    return Check(name, F.expr(where).cast("long"), per=tuple(per))


def min_coverage(name: str, covered: str, min_pct: int, among: str = "true") -> Check:
    """Build a check that warns, with one violation, if `covered` rows are fewer than `min_pct`% of `among` rows."""
    coverage_margin = F.expr(f"if({covered}, 100, 0) - if({among}, {min_pct:d}, 0)")
    return Check(
        name,
        coverage_margin,
        violations=lambda total: (total < 0).cast("long"),
        tolerated=1,
    )


def evaluate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its `violaciones` and `resultado`. Failed checks do not raise."""
    return judge(measure(df, checks), checks)


def measure(
    df: DataFrame,
    checks: Sequence[Check],
    group_by: Sequence[str] = (),
    *,
    stored: bool = False,
) -> DataFrame:
    """Compute one total column per check, named after it and grouped by `group_by`, which must not split its groups.

    Set `stored` when `df` is read from files and has no useful partitioning, so that nested groups share one shuffle.
    """
    grouped_checks = sorted(
        (check for check in checks if check.per), key=lambda check: -len(check.per)
    )
    if any(
        not set(coarse.per) <= set(fine.per)
        for fine, coarse in zip(grouped_checks, grouped_checks[1:])
    ):
        raise ValueError("checks that are evaluated together must have nested groups")
    keys = dict.fromkeys(
        [*group_by, *(grouped_checks[0].per if grouped_checks else ())]
    )
    sum_exprs = sum_columns(*(check.name for check in checks))
    measures = df.select(
        *keys, *(check.measure.cast("long").alias(check.name) for check in checks)
    )

    def aggregate_groups(measures_df: DataFrame) -> DataFrame:
        for check in grouped_checks:
            measures_df = measures_df.groupBy(
                *dict.fromkeys([*group_by, *check.per])
            ).agg(*sum_exprs)
            measures_df = measures_df.withColumn(
                check.name, (F.col(check.name) != 1).cast("long")
            )
        return measures_df

    if stored and len(grouped_checks) > 1:
        group_totals = (
            GroupedRows.of(measures, grouped_checks[-1].per, sized_by=measures)
            .spread()
            .map(aggregate_groups)
            .rows
        )
    else:
        group_totals = aggregate_groups(measures)
    return group_totals.groupBy(*group_by).agg(*sum_exprs)


def judge(totals: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Combine any number of partial totals from `measure` into check results, as returned by `evaluate`."""
    results = totals.agg(*sum_columns(*(check.name for check in checks))).select(
        F.inline(F.array(*map(_check_result, checks)))
    )
    status = bucketize(F.col("violaciones"), {PASS: 0, WARN: F.col("tolerated")}, FAIL)
    return results.select("test_name", "violaciones", status.alias("resultado"))


def _check_result(check: Check) -> Column:
    return F.struct(
        F.lit(check.name).alias("test_name"),
        check.violations(F.zeroifnull(check.name)).alias("violaciones"),
        F.lit(check.tolerated).alias("tolerated"),
    )


def quality_gate(results: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate check results per stage and overall, and flag low pass rates. Warnings do not count as passes."""
    stage_results = (
        df.withColumn("stage_name", F.lit(stage)) for stage, df in results.items()
    )
    status = F.col("resultado")
    totals = (
        reduce(DataFrame.unionByName, stage_results)
        .rollup("stage_name")
        .agg(
            F.count("*").alias("total_tests"),
            F.count_if(status == PASS).alias("tests_passed"),
            F.count_if(status == WARN).alias("tests_warnings"),
            F.count_if(status == FAIL).alias("tests_failed"),
            F.sum("violaciones").alias("violaciones"),
        )
    )
    with_success_rate = totals.fillna("TOTAL").withColumn(
        "success_rate", percent("tests_passed", "total_tests")
    )
    return with_success_rate.withColumn(
        "alerta_calidad", too_few_passed(MIN_SUCCESS_RATE)
    )


def too_few_passed(least_pct: float) -> Column:
    return F.col("success_rate") < least_pct
