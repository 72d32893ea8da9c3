"""Test that jobs produce the same results when Spark recomputes lost shuffle output."""

from dunlin.sources.table import WriteResult, TableSpec
from tests.support import connect, losing_shuffles


def test_merge_writes_and_counts_each_row_exactly_once(spark, warehouse):
    spec = TableSpec(
        "amounts",
        "key bigint, day date, amount int",
        "day",
        ("key", "day"),
        clustered_by=("key",),
    )
    table = warehouse.table(spec)

    def make_batch(keys: range, amount: int):
        day_expr = "date_add(DATE '2026-02-01', int(id % 3)) AS day"
        return spark.range(keys.start, keys.stop).selectExpr(
            "id AS key", day_expr, f"{amount} AS amount"
        )

    with losing_shuffles(spark):
        assert table.merge(make_batch(range(3000), 1)) == WriteResult(inserted=3000)
        assert table.merge(make_batch(range(2000, 3500), 2)) == WriteResult(
            inserted=500, updated=1000
        )
    assert dict(table.read().groupBy("amount").count().collect()) == {1: 2000, 2: 1500}
