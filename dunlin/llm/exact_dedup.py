"""Exact text deduplication, ignoring whitespace, backed by an extendible hash index."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.llm.documents import select_documents, save, text_or_empty, join_source_rows
from dunlin.llm.hash_index import HashIndex, compute_key_digest
from dunlin.llm.words import WHITESPACE_CHARS
from dunlin.operators.joins import lookup_join


def remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE_CHARS, text)


def find_duplicate_groups(docs: DataFrame, index: HashIndex | None = None) -> DataFrame:
    """Insert the documents into an index and map each one to the document kept for its duplicate group.

    Each group keeps the document with the longest original text in code points, breaking ties by smallest id. Null,
    empty and blank texts are treated as equal, and texts are never truncated. Repeated rows count as duplicates, and
    only one is marked `kept`. Rows with a null id are dropped, other columns are ignored, and empty input returns an
    empty result.

    Args:
        docs: The documents to deduplicate.
        index: An index of earlier batches, whose documents also count as group members. Defaults to a new index.

    Returns:
        For each row: `doc_id`, `keep_id`, `group_size`, `kept`, the SHA-256 `digest` of the text with whitespace
        removed, and a `fingerprint` that distinguishes rows with the same id.
    """
    index = index or HashIndex(docs.sparkSession)
    keyed_docs = select_documents(docs).select(
        F.col("doc_id").alias("id"),
        (-F.length("text")).alias("rank"),
        F.xxhash64("text").alias("fingerprint"),
        remove_whitespace(F.col("text")).alias("key"),
    )
    key = F.col("key")
    metadata_columns = {
        "hash": index.hash_of(key),
        "key_bytes": F.octet_length(key),
        "digest": compute_key_digest(key),
    }
    doc_metadata = save(keyed_docs.withColumns(metadata_columns).drop("key"))
    index.insert(keyed_docs, sizes=doc_metadata)

    groups = index.entries().select("digest", "best", "copies")
    row_number = F.row_number().over(
        Window.partitionBy("id", "digest").orderBy("rank", "fingerprint")
    )
    return lookup_join(
        doc_metadata.withColumn("repeat", row_number), groups, ["digest"], "inner"
    ).selectExpr(
        "id AS doc_id",
        "best.id AS keep_id",
        "copies AS group_size",
        "id = best.id AND rank = best.rank AND repeat = 1 AS kept",
        "digest",
        "fingerprint",
    )


def drop_duplicates(docs: DataFrame, index: HashIndex | None = None) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as `kept`, with all their original columns."""
    kept_keys = (
        find_duplicate_groups(docs, index)
        .filter("kept")
        .select("doc_id", "fingerprint")
    )
    return join_source_rows(kept_keys, docs, F.xxhash64(text_or_empty())).select(
        "row.*"
    )
