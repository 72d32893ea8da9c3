"""Date helpers, date ranges and business-day arithmetic. Dates are in UTC regardless of the session time zone."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Ordered to match Spark's dayofweek.
WEEKDAY_NAMES = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`. A bound of None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"period ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(day, day)

    @property
    def is_everything(self) -> bool:
        return self.first is None and self.last is None

    @property
    def is_one_day(self) -> bool:
        return self.first is not None and self.first == self.last

    @property
    def length(self) -> int:
        if self.first is None or self.last is None:
            raise ValueError("the period needs a first and a last day")
        return (self.last - self.first).days + 1

    def __contains__(self, day: date) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(offset) for offset in range(self.length))

    def days_of_month(self) -> range:
        """Return a range that includes every day-of-month value in the period."""
        if (
            self.first
            and self.last
            and self.first.replace(day=1) == self.last.replace(day=1)
        ):
            return range(self.first.day, self.last.day + 1)
        return range(1, 32)

    def halves(self) -> tuple[Period, Period]:
        midpoint = self.first + timedelta(self.length // 2)
        return Period(self.first, midpoint - timedelta(1)), Period(midpoint, self.last)

    def whole_months(self) -> Period:
        """Return the period expanded to full calendar months."""
        first = self.first and self.first.replace(day=1)
        last = self.last and self.last.replace(
            day=monthrange(self.last.year, self.last.month)[1]
        )
        return Period(first, last)

    def earlier_months(self) -> Period:
        """Return a period covering all months before this period's start month."""
        return Period(last=self.first.replace(day=1) - timedelta(1))

    def holds(self, day: str) -> Column:
        """Return a predicate that checks whether a date column is within the period."""
        return _between(day, self.first, self.last)

    def holds_instant(self, timestamp_col: str) -> Column:
        """Return a predicate for timestamps within the period. Compares the column directly to allow file skipping."""
        start_ts = self.first and datetime.combine(self.first, time.min, UTC)
        end_ts = self.last and datetime.combine(self.last, time.max, UTC)
        return _between(timestamp_col, start_ts, end_ts)

    def to_frame(self, spark: SparkSession, date_col: str) -> DataFrame:
        """Return a DataFrame with one row per date in the period."""
        offsets_df = spark.range(0, self.length, numPartitions=1)
        return offsets_df.select(
            F.date_add(F.lit(self.first), F.col("id").cast("int")).alias(date_col)
        )


UNBOUNDED_PERIOD = Period()


def group_consecutive_days(days: Iterable[date]) -> list[Period]:
    """Merge consecutive dates into a minimal, sorted list of periods."""
    runs = groupby(
        enumerate(sorted(set(days))),
        key=lambda indexed_day: indexed_day[1].toordinal() - indexed_day[0],
    )
    return [Period(run[0][1], run[-1][1]) for run in (list(group) for _, group in runs)]


def _between(column: str, start: date | None, end: date | None) -> Column:
    if start is None:
        return F.lit(True) if end is None else F.col(column) <= end
    return F.col(column) >= start if end is None else F.col(column).between(start, end)


def utc_day_sql(timestamp_expr: str) -> str:
    """Return SQL for the UTC date of a timestamp column or SQL expression."""
    return f"date_from_unix_date(floor(unix_seconds({timestamp_expr}) / {SECONDS_PER_DAY}))"


def utc_day(timestamp_expr: str) -> Column:
    return F.expr(utc_day_sql(timestamp_expr))


def utc_hour(timestamp_col: str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(_hours_since_epoch(timestamp_col), 24)


def hour_start(timestamp_col: str) -> Column:
    return F.timestamp_seconds(_hours_since_epoch(timestamp_col) * SECONDS_PER_HOUR)


def _hours_since_epoch(timestamp_col: str) -> Column:
    return F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_HOUR)


def collect_distinct_dates(df: DataFrame, day: str) -> Column:
    """Return a scalar subquery that collects a date column's distinct values into a sorted array.

    With one entry per date, the array stays small. Lookups need no join, which avoids shuffling a large table by date.
    """
    return df.agg(F.sort_array(F.collect_set(day))).scalar()


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def weekday_name(day: Column | str) -> Column:
    return F.element_at(F.lit(WEEKDAY_NAMES), F.dayofweek(day))


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= 5


def week_of_year(day: Column | str) -> Column:
    """Return the Sunday-based week of the year. Unlike ISO weeks, days before the first Sunday are in week 0."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7)


def week_of_month(day: Column | str) -> Column:
    """Return the week of the month, starting at 1 on the first day and incrementing on each subsequent Sunday."""
    return F.floor((F.dayofmonth(day) + 13 - F.dayofweek(day)) / 7)


def business_days(date_a: Column, date_b: Column) -> Column:
    """Count business days (Monday to Friday) between two dates, inclusive, in either order. Null if either is null."""
    # Count from Monday 1969-12-29 so that weeks start at multiples of seven.
    start = F.unix_date(F.least(date_a, date_b)) + 3
    end = F.unix_date(F.greatest(date_a, date_b)) + 3
    return F.when(
        date_a.isNotNull() & date_b.isNotNull(),
        _business_days_before(end + 1) - _business_days_before(start),
    )


def _business_days_before(day_number: Column) -> Column:
    return F.floor(day_number / 7) * 5 + F.least(F.pmod(day_number, 7), F.lit(5))
