from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from dunlin.functions import dates, numbers, text
from dunlin.functions.dates import Period
from tests.feeds import feb


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_business_days_matches_brute_force_count(spark):
    days = [
        start + timedelta(offset)
        for start in (date(1969, 12, 20), feb(20))
        for offset in range(16)
    ]
    pairs = [(start, end) for start in days for end in days]
    expected = [
        sum(
            (min(a, b) + timedelta(n)).weekday() < 5
            for n in range(abs((a - b).days) + 1)
        )
        for a, b in pairs
    ]
    open_ended = [(feb(1), None), (None, feb(1))]
    actual = evaluate(
        spark,
        dates.business_days(F.col("a"), F.col("b")),
        "a date, b date",
        pairs + open_ended,
    )
    assert actual == [*expected, None, None]


def test_weeks_start_on_sunday(spark):
    days = [date(2022, 12, 20) + timedelta(offset) for offset in range(800)]
    fields = F.struct(
        dates.week_of_year("day"), dates.week_of_month("day"), dates.weekday_name("day")
    )
    week_by_day = {day: int(f"{day:%U}") for day in [*days, date(2022, 12, 1)]}
    expected = [
        (
            week_by_day[day],
            week_by_day[day] - week_by_day[day.replace(day=1)] + 1,
            f"{day:%A}",
        )
        for day in days
    ]
    assert evaluate(spark, fields, "day date", [(day,) for day in days]) == expected


def test_days_and_hours_are_utc(spark):
    timestamps = [
        datetime(2026, 2, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
    ]
    fields = F.struct(
        dates.utc_day("at"),
        dates.utc_hour("at"),
        Period.day(feb(1)).holds_instant("at"),
    )
    actual = evaluate(
        spark, fields, "at timestamp", [(timestamp,) for timestamp in timestamps]
    )
    assert actual == [(feb(1), 0, True), (date(1969, 12, 31), 23, False)]


def test_period_operations_and_validation():
    assert Period(feb(1), feb(5)).halves() == (
        Period(feb(1), feb(2)),
        Period(feb(3), feb(5)),
    )
    assert Period.day(feb(17)).whole_months() == Period(feb(1), feb(28))
    assert feb(1) in Period(last=feb(1)) and feb(2) not in Period(last=feb(1))
    with pytest.raises(ValueError, match="before it starts"):
        Period(feb(2), feb(1))


def test_ratios_round_half_away_from_zero(spark):
    pairs = [
        (num, denom) for num in range(-210, 211) for denom in (1, 3, 8, 200, 400, -8)
    ]
    expected = [
        float((Decimal(num) / denom).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for num, denom in pairs
    ]
    assert evaluate(
        spark, numbers.rounded_ratio("a", "b"), "a long, b long", [*pairs, (1, 0)]
    ) == [*expected, None]


def test_exact_sum_is_independent_of_partitioning(spark):
    amounts_df = spark.range(1, 20001).select((F.col("id") / 100).alias("amount"))
    totals = {
        amounts_df.repartition(partitions).agg(numbers.exact_sum("amount")).first()[0]
        for partitions in (1, 7)
    }
    assert totals == {2000100.0}


def test_ratio_at_threshold_does_not_exceed_tolerance(spark):
    is_out_of_tolerance = numbers.exceeds_tolerance(
        (F.col("a"), F.col("b")), (F.col("c"), F.col("d")), 30
    )
    scale = 10**15
    rows = [
        (13, 100, 1, 10),
        (13 * scale + 1, 100 * scale, scale, 10 * scale),
        (1, 9, 0, 9),
        (1, 2, None, None),
    ]
    assert evaluate(
        spark, is_out_of_tolerance, "a long, b long, c long, d long", rows
    ) == [False, True, True, False]


@pytest.mark.parametrize("ansi", [True, False])
def test_ids_and_amounts_are_parsed_strictly(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = {
        "7": (True, 7, 7.0),
        " +007 ": (True, None, 7.0),
        "-9223372036854775808": (True, -(2**63), -(2.0**63)),
        "9223372036854775808": (False, None, 2.0**63),
        "7.50": (False, None, 7.5),
        **dict.fromkeys(
            ["7\n", "\t7", "７", "1e3", "NaN", "7.", ""], (False, None, None)
        ),
    }
    parsed = F.struct(
        text.is_integer("value"),
        text.parse_canonical_integer("value"),
        text.parse_amount("value"),
    )
    assert evaluate(spark, parsed, "value string", [(case,) for case in cases]) == list(
        cases.values()
    )
