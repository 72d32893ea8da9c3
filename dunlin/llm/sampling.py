"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.llm.documents import save
from dunlin.operators.joins import lookup_join

_HASH_RANGE = 2**53


def bounded_stratified_sample(
    df: DataFrame,
    key_col: str,
    stratum: Column,
    rows_per_stratum: int,
    total_rows: int,
    seed: int,
) -> DataFrame:
    """Sample about `rows_per_stratum` rows from each non-null stratum, up to `total_rows` overall.

    Supports any number of strata. When `total_rows` is the limiting factor, the large strata are downsampled evenly.
    Rows are selected by the hash of `key_col`, so the sample and its order are independent of partitioning. Rows are
    deduplicated, so heavily duplicated rows don't displace others. Adds the columns `strata` (number of strata),
    `stratum_rows` (number of distinct keys in the row's stratum) and `lot` (the sample's sort key).
    """
    key_hash = F.xxhash64(key_col, F.lit(seed))
    df = df.withColumn("stratum", stratum).filter("stratum IS NOT NULL")
    sizes_df = save(
        df.groupBy("stratum").agg(F.count_distinct(key_hash).alias("stratum_rows"))
    )
    num_strata, target_rows = sizes_df.agg(
        F.count("*"), F.sum(F.least("stratum_rows", F.lit(rows_per_stratum)))
    ).first()
    # The `lot` column is the expected rank of a row within its stratum.
    expected_rank = (
        F.pmod(key_hash, F.lit(_HASH_RANGE)) / _HASH_RANGE * F.col("stratum_rows")
    )
    candidates_df = lookup_join(df, sizes_df, ["stratum"], "inner").withColumns(
        {"strata": F.lit(num_strata), "lot": expected_rank}
    )
    candidates_df = candidates_df.filter(
        F.col("lot") < 2 * rows_per_stratum + 30
    ).distinct()
    return (
        candidates_df.orderBy("lot", key_col, "stratum")
        .limit(min(target_rows or 0, total_rows))
        .drop("stratum")
    )
