import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dunlin.operators.components import connected_components
from dunlin.operators.groups import GroupedRows
from dunlin.operators.joins import lookup_join, prefilter_by_keys
from dunlin.operators.key_filter import KeyFilter
from dunlin.operators.merge import ACTION, merge_rows, take
from dunlin.operators.ranking import keep_first
from dunlin.operators.sizing import SKEWED_GROUP_ROWS, KEY_FILTER_WORDS
from dunlin.operators.standings import rank_as_of_start
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where key 0 has a third of the rows."""
    return spark.range(0, 30000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id"
    )


@pytest.fixture
def probing(configure):
    configure(
        {
            SKEWED_GROUP_ROWS: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def test_skewed_group_results_match_window_functions(skewed, probing):
    df = skewed.selectExpr("*", "nullif(id % 7, 0) AS value", "id % 2 AS side")
    order_by = [F.desc_nulls_first("value"), "id"]
    window = Window.partitionBy("key")
    groups = (
        GroupedRows.of(df, ["key"])
        .numbered("number", order_by, within=["side"])
        .with_aggregates({"top": F.max("id")})
    )
    assert groups.crowded.select("key").distinct().collect() == [(0,)]
    row_number = F.row_number().over(
        Window.partitionBy("key", "side").orderBy(*order_by)
    )
    assert_same_rows(
        groups.rows,
        df.withColumns({"number": row_number, "top": F.max("id").over(window)}),
    )


def test_running_sums_of_skewed_groups_continue_across_range_partitions(
    skewed, probing
):
    df = skewed.withColumn("value", F.expr("id % 11 - 3"))
    expected_df = df.withColumn(
        "so_far", F.sum("value").over(Window.partitionBy("key").orderBy(F.desc("id")))
    )
    assert_same_rows(
        GroupedRows.of(df, ["key"])
        .with_running_sums({"so_far": "value"}, [F.desc("id")])
        .rows,
        expected_df,
    )


def test_duplicate_rows_in_skewed_group_are_distributed_across_tasks(skewed, probing):
    hot_key_df = (
        GroupedRows.of(skewed.selectExpr("key", "key AS copy"), ["key"])
        .numbered("number", ["copy"])
        .crowded
    )
    assert sorted(
        number for (number,) in hot_key_df.select("number").collect()
    ) == list(range(1, hot_key_df.count() + 1))
    assert len(hot_key_df.inputFiles()) >= 6


def test_balanced_groups_are_not_split(spark, probing):
    assert (
        GroupedRows.of(spark.range(40000).selectExpr("id % 20 AS key"), ["key"]).crowded
        is None
    )


def test_keep_first_applies_group_limit_before_shuffle(skewed):
    deduplicated_df = keep_first(skewed, ["key"], [F.desc("id")])
    assert deduplicated_df.filter("key = 0").collect() == [(0, 29997)]
    assert "row_number(), 1, Partial" in get_executed_plan(deduplicated_df)


def test_lookup_join_broadcasts_only_below_threshold(spark, skewed, configure):
    lookup_df = spark.range(1000).groupBy(F.col("id").alias("key")).count()
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(skewed, lookup_df, ["key"])
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": 100})
    assert "Broadcast" not in get_executed_plan(lookup_join(skewed, lookup_df, ["key"]))


def test_bounded_key_filter_prunes_rows_without_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, KEY_FILTER_WORDS: 1250})
    df = spark.range(200_000).toDF("key")
    keys_df = spark.range(0, 200_000, 20).selectExpr("int(id) AS key")
    filtered_df = prefilter_by_keys(df.withColumn("payload", F.rand()), keys_df)
    retained_keys = {key for key, _ in filtered_df.collect()}
    assert (
        retained_keys >= set(range(0, 200_000, 20))
        and len(retained_keys) < 10_000 + 0.04 * 190_000
    )
    assert KeyFilter.of(keys_df).words.count() <= 1250
    assert "BroadcastHashJoin" in get_executed_plan(
        filtered_df
    ) and "hashpartitioning(key" not in get_executed_plan(filtered_df)
    assert prefilter_by_keys(df, keys_df.limit(0)).isEmpty()


@pytest.mark.parametrize("crowded_rows", [100, 10**9], ids=["in ranges", "in one task"])
def test_each_row_is_ranked_among_rows_valid_on_its_start_day(
    spark, configure, probing, crowded_rows
):
    configure({SKEWED_GROUP_ROWS: crowded_rows})
    rng, rows = random.Random(4), []
    for member in range(400):
        days = sorted(rng.sample(range(3, 32), rng.randint(1, 6)))
        for valid_from, valid_to in zip(days, [day - 1 for day in days[1:]] + [31]):
            rows.append(
                (min(member % 9, 2), member, rng.randrange(20), valid_from, valid_to)
            )
    scores_df = spark.createDataFrame(
        rows, "league int, member int, points int, since int, until int"
    )
    order_by = [F.desc("points"), "member", "since"]
    validity_interval = (F.col("since"), F.col("until"))
    ranked_df = rank_as_of_start(
        scores_df, ["league"], order_by, validity_interval, range(3, 32), "rank"
    )

    def get_expected_rank(league, member, points, day, _):
        sort_keys = [
            (-other[2], other[1])
            for other in rows
            if other[0] == league and other[3] <= day <= other[4]
        ]
        return sorted(sort_keys).index((-points, member)) + 1

    assert sorted(ranked_df.collect()) == sorted(
        (*row, get_expected_rank(*row)) for row in rows
    )
    assert "Generate" not in get_executed_plan(ranked_df)


def test_shuffle_lookup_join_splits_skewed_partition(spark, skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    counts_df = skewed.groupBy("key").count()
    joined_df = (
        lookup_join(skewed, counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("id") * F.col("count")))
    )
    assert "skew=true" in get_executed_plan(joined_df)


def test_merge_updates_only_specified_columns(spark):
    schema = "key int, amount int, note string"
    target_df = spark.createDataFrame(
        [(1, 10, "old"), (2, 20, "old"), (3, 30, "locked")], schema
    )
    source_df = spark.createDataFrame(
        [(2, None, "new"), (3, 31, "new"), (4, 40, "new")], schema
    )
    merged_df = merge_rows(
        target_df, source_df, ["key"], take("amount", when="stored.note <> 'locked'")
    )
    assert merged_df.select("key", "amount", "note", ACTION).orderBy(
        "key"
    ).collect() == [
        (1, 10, "old", "untouched"),
        (2, None, "old", "matched"),
        (3, 30, "locked", "matched"),
        (4, 40, "new", "inserted"),
    ]


def test_connected_components_match_depth_first_search(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(700, 900)),
        (950, 950),
        (chain[0], chain[1]),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    actual = connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
