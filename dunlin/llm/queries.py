"""Queries that run each operator on a full table in a corpus directory, using the production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.collocations import PhraseMiner
from dunlin.llm.decontamination import Winnowing
from dunlin.llm.documents import read_table
from dunlin.llm.exact_dedup import find_duplicate_groups
from dunlin.llm.jaccard_join import JaccardJoin
from dunlin.llm.language import LanguageModel
from dunlin.llm.licenses import scan_licenses
from dunlin.llm.mixing import mix_sources
from dunlin.llm.neighbours import VectorIndex
from dunlin.llm.packing import pack_pieces
from dunlin.llm.substring_dedup import remove_repeated_windows
from dunlin.llm.suffix_dedup import remove_repeated_bytes
from dunlin.llm.tokenizing import tokenize_documents
from dunlin.llm.toxicity import ToxicityModel

MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_repeats": 2}
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors_df = read_table(spark, source_dir, "embeddings")
    return VectorIndex.build(vectors_df).search(
        vectors_df.filter(F.col("vec_id") % 100 == 0), k=10
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    groups_df = find_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_table(spark, source_dir, "documents"))


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove all 400-byte substrings that occur more than once and return removal statistics per document."""
    return remove_repeated_bytes(
        read_table(spark, source_dir, "documents"), span=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a data mix 1.5 times the size of the corpus."""
    return mix_sources(read_table(spark, source_dir, "documents"), **MIX_CONFIG).drop(
        "fingerprint"
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the toxicity of any documents with a non-null id. A fifth of the labels is held out for evaluation."""
    docs_df = read_table(spark, source_dir, "documents").dropna(subset="doc_id")
    is_held_out = _assign_fold(5) == 0
    model = ToxicityModel.fit(
        docs_df, read_table(spark, source_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the most likely language of any documents with a non-null id, using the margin as the score.

    A quarter of the labels is held out.
    """
    docs_df = read_table(spark, source_dir, "documents").dropna(subset="doc_id")
    is_held_out = _assign_fold(4) == 2
    prediction = LanguageModel.fit(docs_df.filter(~is_held_out)).identify(F.col("text"))
    predictions_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "verdict.lang AS lang_pred",
        "verdict.margin AS score",
        "verdict.rejected",
    )


def repeated_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove all previously seen 20-word windows and return removal statistics per document."""
    deduplicated_df = remove_repeated_windows(
        read_table(spark, source_dir, "documents"), window=20
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def packing_plan(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of every document chunk, with a checksum in place of its token ids."""
    docs_df = read_table(spark, source_dir, "documents")
    return pack_pieces(
        checksummed_pieces(docs_df, tokenizer_dir).drop("ids"),
        docs_df.count(),
        SEQUENCE_TOKENS,
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity >= 0.8 on 5-word shingles."""
    components_df = JaccardJoin(shingle_words=5, percent=80).components(
        read_table(spark, source_dir, "documents")
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words that fall in a 10-gram shared with a benchmark item, and report the matched items."""
    docs_df, benchmark_df = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return (
        Winnowing(window=10)
        .overlaps(docs_df, benchmark_df)
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("item_ids").cast("long").alias("n_items"),
            F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


def top_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each language's 2,000 most cohesive phrases of two to five words that occur at least 100 times."""
    return (
        PhraseMiner(min_count=100, max_words=5, top=2000)
        .mine(read_table(spark, source_dir, "documents"))
        .phrases
    )


def checksummed_pieces(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks and add an `ids_crc32` checksum. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_documents(docs_df, tokenizer_path, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
