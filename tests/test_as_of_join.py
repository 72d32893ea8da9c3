import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dunlin.operators.groups import GroupedRows
from dunlin.operators.sizing import SKEWED_GROUP_ROWS
from dunlin.operators.sweep import sweep, sweep_in_ranges
from tests.feeds import feb
from tests.support import get_executed_plan

ROWS = "key int, time int"
VERSIONS = "key int, since int, value int"


def compute_expected(rows: list[tuple], versions: list[tuple]) -> Counter:
    def get_version_as_of(key, time):
        candidates = [
            version[1:]
            for version in versions
            if None not in (key, time, version[1]) and version[0] == key
        ]
        return max(
            (version for version in candidates if version[0] <= time),
            default=(None, None),
        )

    return Counter(
        {
            (*row, *get_version_as_of(*row)): count
            for row, count in Counter(rows).items()
        }
    )


@pytest.mark.parametrize("join", [sweep, sweep_in_ranges])
def test_joins_latest_version_as_of_row_date_even_if_value_is_null(spark, join):
    versions = [
        (1, feb(5), "a"),
        (1, feb(9), "b"),
        (1, feb(20), None),
        (2, feb(1), "c"),
        (None, feb(1), "d"),
    ]
    rows = [(1, feb(day)) for day in (4, 5, 8, 9, 19, 28)] + [
        (1, None),
        (3, feb(9)),
        (None, feb(9)),
    ]
    history_df = spark.createDataFrame(versions, "key int, since date, v string")
    joined_df = join(
        spark.createDataFrame(rows, "key int, day date"),
        history_df,
        ["key"],
        "day",
        "since",
    )
    assert joined_df.columns == ["key", "day", "since", "v"]
    expected = zip(rows, [None, "a", "a", "b", "b", None, None, None, None])
    assert Counter(
        ((row.key, row.day), row.v) for row in joined_df.collect()
    ) == Counter(expected)


def test_skewed_keys_are_split_across_tasks_and_match_brute_force(spark, configure):
    configure(
        {
            SKEWED_GROUP_ROWS: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng = random.Random(2)
    # Key 0 has a third of the rows, most with the same time value, and so few versions that most ranges have none.
    rows = [(0, rng.choice([50, 50, rng.randrange(100)])) for _ in range(10_000)] + [
        (None, 7)
    ] * 5000
    rows += [
        (rng.randrange(1, 40), rng.choice([None, *range(100)])) for _ in range(15_000)
    ]
    versions = [(0, 3, 1), (0, 50, None), (0, 51, 2), (None, 1, 3), (1, None, 4)]
    versions += [
        (key, since, rng.randrange(9))
        for key in range(1, 30)
        for since in rng.sample(range(100), 12)
    ]
    rng.shuffle(rows)

    groups = GroupedRows.of(spark.createDataFrame(rows, ROWS), ["key"])
    joined = groups.as_of_join(
        spark.createDataFrame(versions, VERSIONS), "time", "since"
    )
    assert Counter(map(tuple, joined.rows.collect())) == compute_expected(
        rows, versions
    )
    range_counts_df = (
        spark.read.parquet(*joined.crowded.inputFiles()).groupBy("_range").count()
    )
    assert range_counts_df.agg(F.max("count")).first()[0] < 15_000 / 4
    assert "Join" not in get_executed_plan(joined.rows)


def test_rejects_conflicting_column_names(spark):
    df = spark.createDataFrame([], f"{ROWS}, value int")
    with pytest.raises(ValueError, match="both sides .* value"):
        sweep(df, spark.createDataFrame([], VERSIONS), ["key"], "time", "since")
