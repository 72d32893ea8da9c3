"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

The budget is measured in fixed-size blocks of words. Blocks (the method's "seats") are allocated to sources by the
highest quotients target / 1, 3, 5, ..., then to each source's shards in the same way. Every shard therefore gets an
integer quota, and the quotas sum exactly to the total. Each shard sorts its documents by a seeded hash and takes words
from the start until its quota is filled, wrapping around if it runs out. Only the last document taken can be truncated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.llm.documents import select_documents, save, text_or_empty, join_source_rows
from dunlin.llm.words import WORD_PATTERN, WORD_END_PATTERN
from dunlin.operators.joins import lookup_join

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 1,
    block_words: int = 16,
    shard_docs: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document. The result is deterministic for a given input and seed.

    A null source is treated as a regular source and sorts last. Null and empty texts have no words and are never
    sampled, and texts are counted in full regardless of length. Tied quotients go to the first source or shard.
    Duplicate rows are treated as separate documents. Rows with a null id are dropped, other columns are ignored, and
    empty input produces empty output.

    Args:
        docs: Documents with a `source` column. The per-source totals, one row each, are processed in a single task.
        weights: Either a mapping from source name to weight, where missing sources get 0, or a sequence of weights
            assigned round-robin to the sources in code-point order.
        budget: Size of the mix as a multiple of the total word count.
        max_repeats: Maximum number of times a word can be sampled. Budget above a source's cap is redistributed to the
            other sources by weight.
        block_words: Number of words per block. A source deviates from its target by about half a block per shard.
        shard_docs: Average number of documents per shard. A task only needs to process one shard at a time.
        seed: Seed for the document order.

    Returns:
        For each input row: `doc_id`, its `size` in words, its source's `source_size` and `target`, the number of words
        `taken` including repeats, and a `fingerprint` that distinguishes rows with the same id.
    """
    doc_sizes = select_documents(
        docs,
        _source_key(F.col("source")).alias("source"),
        _fingerprint().alias("fingerprint"),
    )
    doc_sizes = save(
        doc_sizes.withColumn(
            "size", F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long")
        ).drop("text")
    )

    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / shard_docs).alias("shards"),
    )
    sources = _with_targets(
        sources.withColumn("weight", _source_weight(weights)), budget, max_repeats
    )
    total_blocks = F.round(
        F.sum("target").over(Window.partitionBy()) / block_words
    ).cast("long")
    sources = save(
        allocate_sainte_lague(
            sources.withColumn("seats", total_blocks), "target", "source"
        ).drop("seats")
    )

    doc_hash = F.xxhash64("doc_id", "fingerprint", F.lit(seed))
    sharded = lookup_join(
        doc_sizes, sources.withColumnRenamed("quota", "seats"), ["source"], "inner"
    )
    sharded = sharded.withColumns(
        {"lot": doc_hash, "shard": F.pmod(doc_hash, F.col("shards"))}
    )
    shards = sharded.groupBy("source", "shard", "seats").agg(
        F.sum("size").alias("shard_size")
    )
    shards = allocate_sainte_lague(
        shards, "shard_size", "shard", within=["source"]
    ).drop("seats")

    shard_window = Window.partitionBy("source", "shard").orderBy(
        "lot", "doc_id", "fingerprint"
    )
    start_offset = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    word_quota = F.least(
        F.col("quota") * block_words, F.col("shard_size") * max_repeats
    )
    allocated = sharded.join(shards, ["source", "shard"]).withColumns(
        {"start": start_offset, "words": word_quota}
    )
    taken_expr = "if(size = 0, 0, (words div shard_size) * size + least(greatest(words % shard_size - start, 0), size))"
    return allocated.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"{taken_expr} AS taken",
        "fingerprint",
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Return one row per sampled copy of each document, preserving its id and all other columns.

    A partial copy is truncated after its last sampled word, and its `n_chars` is updated if that column exists.
    """
    mix = mix.filter("taken > 0").select("doc_id", "fingerprint", "size", "taken")
    copy_offsets = F.explode(
        F.sequence(F.lit(0), F.col("taken") - 1, F.col("size"))
    ).alias("before")
    df = join_source_rows(mix, docs, _fingerprint()).select("*", copy_offsets)
    words_left = F.col("taken") - F.col("before")
    prefix = F.array_join(
        F.slice(F.split("row.text", WORD_END_PATTERN), 1, words_left.cast("int")), ""
    )
    truncated = F.col("row").withField("text", prefix)
    if "n_chars" in docs.columns:
        truncated = truncated.withField(
            "n_chars", F.length(prefix).cast(docs.schema["n_chars"].dataType)
        )
    return df.select(
        F.when(words_left < F.col("size"), truncated)
        .otherwise(F.col("row"))
        .alias("row")
    ).select("row.*")


def allocate_sainte_lague(
    df: DataFrame, weight_col: str, key_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a `quota` column that apportions `seats` among the rows of each group defined by the `within` columns.

    A row's k-th seat has the quotient weight / (2k - 1), and seats go to the highest quotients. For n rows, this is
    equivalent to rounding each row's share of some total within n / 2 of the seat count. Most seats are therefore
    guaranteed, and only about three quotients per row are generated and ranked, regardless of the seat count.
    """
    window = Window.partitionBy(*within)
    share = F.coalesce(
        F.try_divide(weight_col, F.sum(weight_col).over(window)), F.lit(0)
    )
    tolerance = F.count("*").over(window) / 2
    bounded = df.select(
        F.struct("*").alias("party"),
        *within,
        F.greatest(F.floor(share * (F.col("seats") - tolerance) - 0.5), F.lit(0)).alias(
            "certain"
        ),
        F.ceil(share * (F.col("seats") + tolerance) + 0.5).alias("most"),
    )
    bounded = bounded.withColumn(
        "open", F.col("party.seats") - F.sum("certain").over(window)
    )
    candidates = bounded.select(
        "*", F.explode(F.sequence(F.col("certain") + 1, "most")).alias("seat")
    )
    quotient = F.col("party")[weight_col] / (2 * F.col("seat") - 1)
    ranked = candidates.withColumn(
        "rank",
        F.row_number().over(window.orderBy(quotient.desc(), F.col("party")[key_col])),
    )
    allocated = ranked.groupBy("party", "certain").agg(
        F.count_if(F.col("rank") <= F.col("open")).alias("won")
    )
    return allocated.selectExpr("party.*", "certain + won AS quota")


def _source_key(source: Column) -> Column:
    """Return a non-null key that preserves source order and sorts the null source last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _fingerprint() -> Column:
    return F.xxhash64(_source_key(F.col("source")), text_or_empty())


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    weight_array = F.array(*(F.lit(float(value)) for value in values))
    if isinstance(weights, Mapping):
        weight_map = F.map_from_arrays(
            F.array(*(_source_key(F.lit(name)) for name in weights)), weight_array
        )
        return F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(0.0))
    return weight_array[
        (F.row_number().over(Window.orderBy("source")) - 1) % len(values)
    ]


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add a `target` column that splits the budget by weight without exceeding any source's cap (water-filling).

    Sources reach their caps in ascending order of cap / weight. For each source, assuming that all earlier sources are
    capped gives a candidate level, in words per unit of weight, for the rest. The true level is the largest candidate.
    """
    cap = F.col("source_size") * max_repeats
    weight = F.col("weight")
    all_rows = Window.partitionBy()
    cap_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    capped_words = F.sum(cap).over(cap_window) - cap
    capped_weight = F.sum(weight).over(cap_window) - weight
    remaining = F.sum("source_size").over(all_rows) * float(budget) - capped_words
    levels = sources.withColumn(
        "level",
        F.when(weight > 0, remaining / (F.sum(weight).over(all_rows) - capped_weight)),
    )
    level = F.coalesce(F.max("level").over(all_rows), F.lit(0.0))
    return levels.withColumn(
        "target", F.least(cap.cast("double"), level * weight)
    ).drop("level")
