"""Test the queries and the pipeline on the sample corpus."""

import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from dunlin.llm import queries, statements
from dunlin.llm.documents import read_table, save
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    split_words,
)
from tests.support import assert_matches_sql

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def source_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, statements.EXACT_DUPLICATES),
        (queries.repeated_windows, statements.REPEATED_WINDOWS),
        (queries.near_duplicates, statements.NEAR_DUPLICATES),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP),
        (queries.top_collocations, statements.TOP_COLLOCATIONS),
    ],
    ids=[
        "exact_duplicates",
        "repeated_windows",
        "near_duplicates",
        "benchmark_overlap",
        "top_collocations",
    ],
)
def test_query_matches_reference_sql(spark, source_dir, query, statement):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
    assert_matches_sql(query(spark, source_dir), connection, statement)


@pytest.mark.parametrize(
    ("query", "table", "is_right", "folds", "fold"),
    [
        (queries.document_languages, "documents", "lang_pred = lang", 4, 2),
        (queries.toxicity_scores, "labels", "predicted = toxic", 5, 0),
    ],
    ids=["languages", "toxicity"],
)
def test_held_out_accuracy(spark, source_dir, query, table, is_right, folds, fold):
    predictions = query(spark, source_dir).join(
        read_table(spark, source_dir, table), "doc_id"
    )
    rows = predictions.selectExpr(
        "doc_id", "held_out", "score", f"{is_right} AS is_right"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
        and 0 <= row.score <= 1
        for row in rows
    )
    outcomes = [row.is_right for row in rows if row.held_out]
    assert sum(outcomes) >= 0.95 * len(outcomes)


def test_each_pipeline_stage_transforms_its_input(spark, data_dir):
    results = [read_table(spark, str(data_dir / "sf0.001"), "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(save(stage(spark, results[-1], "")))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, language_filtered, exact_deduped, near_deduped, mixed, packed = (
        result.collect() for result in results
    )

    assert set(raw) > set(language_filtered) > set(exact_deduped) > set(
        near_deduped
    ) and len(language_filtered) > 0.9 * len(raw)
    assert len(exact_deduped) == len(
        {"".join(split_words(row.text)) for row in language_filtered}
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.005)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert collect_row_counts(
        corpus_pipeline.run(spark, str(data_dir / "sf0.001"))
    ) == Counter(map(tuple, packed))


def test_language_stage_warns_and_keeps_unlabelled_corpus(spark, caplog):
    docs = documents(
        spark,
        [(*row, None, None, None) for row in make_edge_case_rows(long_words=50)],
        SCHEMA,
    )
    assert collect_row_counts(
        corpus_pipeline.keep_identified_languages(spark, docs, "")
    ) == collect_row_counts(docs)
    assert "none is rejected" in caplog.text


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, name, stage):
    docs = documents(
        spark,
        [
            (*row, *["xx" if n % 2 else None] * 2, None)
            for n, row in enumerate(make_edge_case_rows())
        ],
        SCHEMA,
    )
    result = stage(spark, docs, "")
    row_counts = Counter(row.doc_id for row in result.collect())
    assert name == "packing" or result.columns == docs.columns
    # Check the very long text (9004), the null text (-5) and the duplicate row (9005).
    assert row_counts[9004] >= 1
    assert row_counts[-5] == (name in ("jaccard_join", "packing"))
    assert (
        row_counts[9005]
        == {"exact_dedup": 1, "jaccard_join": 1, "mixing": row_counts[9005]}.get(
            name, 2
        )
        > 0
    )
    assert stage(spark, docs.limit(0), "").collect() == []
