"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns, regardless of column names, and every stage returns an empty result for empty input.
Texts are never truncated.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from dunlin.llm.documents import read_table, save
from dunlin.llm.exact_dedup import drop_duplicates
from dunlin.llm.jaccard_join import JaccardJoin
from dunlin.llm.language import LanguageModel
from dunlin.llm.mixing import apply_mix, mix_sources
from dunlin.llm.packing import pack_pieces
from dunlin.llm.queries import MIX_CONFIG, SEQUENCE_TOKENS, checksummed_pieces


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' labels and drop texts that clearly match no known language.

    Null texts, empty texts and ties between languages are dropped. A row's own `lang`, null or not, does not determine
    whether it is kept, and duplicate rows get the same result. If no text containing a letter is labeled, there is no
    training data, so all rows are kept and a warning is logged.
    """
    model = LanguageModel.fit(docs)
    if not model.dictionaries:
        logging.getLogger(__name__).warning(
            "No document has a language label to learn from, so none is rejected."
        )
        return docs
    return model.accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null texts are treated as empty, duplicate rows are collapsed, and rows with a null id are dropped.
    """
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on 5-word shingles), keeping each connected component's smallest id.

    Texts without words match nothing and are kept. One row is kept per id, and rows with a null id are dropped.
    """
    return JaccardJoin(shingle_words=5, percent=80).deduplicate(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so each source, including the null source, has its target share of words.

    Upsampled documents keep their id, and duplicate rows count as separate documents. Quotient ties are broken by
    source in code-point order, then by shard. Texts without words and rows with a null id are dropped.
    """
    return apply_mix(docs, mix_sources(docs, **MIX_CONFIG))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document piece and its position in a training sequence.

    Pieces of equal length are placed in order of id and piece number. Duplicate rows are packed separately, a null or
    empty text yields only the end-of-document token, and rows with a null id are dropped.
    """
    return pack_pieces(checksummed_pieces(docs), docs.count(), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
