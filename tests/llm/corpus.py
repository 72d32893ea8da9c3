"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor block bucket cell class_id copies digest fingerprint hash id ids kept key label length license lot offset "
    "piece rank row sequence_id shard size start taken target toxic verdict words "
    "a around content fault hit n part parts phrase pick picks place previous score text_hash turns wave ways "
    "marks parcel spelled stop strata stratum"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def prose(rng: random.Random, count: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(count))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows(
    long_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, unusual characters, very long text, duplicate rows and duplicate IDs."""
    rng = random.Random(99)
    duplicate_text = prose(rng, 120)
    return [
        (-5, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r"),
        (9003, "no break spaces \x1c \x00 ÉÑ 😀 日本語"),
        (9004, prose(rng, long_words)),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, "b shares its id"),
        (9006, "a shares its id"),
        (None, prose(rng, 40)),
        (2**62, "one"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, adding dummy `CONFLICTING_COLUMNS` to expose column name collisions."""
    return spark.createDataFrame(rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash"))
    )


def get_sorted_rows_with_id(rows: list[tuple]) -> list[tuple]:
    """Drop null IDs, treat null text as empty, and sort by ID and then text, as the operators do."""
    valid_rows = [
        (doc_id, text or "", *rest)
        for doc_id, text, *rest in rows
        if doc_id is not None
    ]
    return sorted(valid_rows, key=lambda row: row[:2])


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))
