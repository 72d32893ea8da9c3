from collections import Counter

from pyspark.sql import functions as F

from dunlin.llm.sampling import bounded_stratified_sample


def test_duplicates_of_sampled_row_do_not_change_sample(spark):
    def collect_sample(df):
        return bounded_stratified_sample(
            df, "key", F.col("kind"), rows_per_stratum=100, total_rows=1000, seed=0
        ).collect()

    df = spark.range(4000).selectExpr("id AS key", "id % 2 AS kind")
    sample = collect_sample(df)
    assert len(sample) == 200 and min(Counter(row.kind for row in sample).values()) > 70
    duplicates_df = spark.range(2000).select(
        F.lit(sample[0].key), F.lit(sample[0].kind)
    )
    assert collect_sample(df.union(duplicates_df)) == sample


def test_large_strata_are_downsampled_to_fit_total_row_limit(spark, as_if_large):
    df = spark.range(7100).selectExpr(
        "id AS key", "if(id < 1100, id, -1 - id % 2) AS kind"
    )
    sample_df = bounded_stratified_sample(
        df, "key", F.col("kind"), rows_per_stratum=500, total_rows=1300, seed=0
    )
    stratum_sizes = Counter(row.kind for row in sample_df.collect())
    assert (
        stratum_sizes.total() == 1300
        and len(stratum_sizes) == 1102
        and min(stratum_sizes[-1], stratum_sizes[-2]) > 70
    )
