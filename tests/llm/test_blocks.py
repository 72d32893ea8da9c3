import random

import pytest

from dunlin.llm import blocks
from dunlin.llm.blocks import DocumentBlocks
from dunlin.llm.documents import save
from tests.llm.corpus import collect_row_counts, documents, make_edge_case_rows, prose
from tests.support import get_executed_plan


@pytest.fixture
def docs(spark):
    rng = random.Random(31)
    return documents(
        spark,
        [
            *((doc_id, prose(rng, 20)) for doc_id in range(300)),
            *make_edge_case_rows(long_words=500),
        ],
    )


def get_block_sizes(corpus: DocumentBlocks):
    return corpus.map(lambda block: {"size": [len(block)]}, "size long")


def test_map_passes_shuffle_side_input_but_not_text(docs):
    corpus = DocumentBlocks.of(docs, block_bytes=1000)
    assert "Exchange" not in get_executed_plan(get_block_sizes(corpus))

    def compare_sizes(block, side_input):
        return {"agree": [side_input["size"].to_pylist() == [len(block)]]}

    second_pass = corpus.map_with(
        save(get_block_sizes(corpus)), compare_sizes, "agree boolean"
    )
    assert get_executed_plan(second_pass).count("Exchange") == 1
    assert collect_row_counts(second_pass.select("agree")) == {
        (True,): get_block_sizes(corpus).count()
    }


def test_blocks_stay_intact_when_sharing_a_bucket(docs, monkeypatch):
    baseline = collect_row_counts(
        get_block_sizes(DocumentBlocks.of(docs, block_bytes=1000))
    )
    monkeypatch.setattr(blocks, "MAX_BUCKETS", 2)
    assert (
        collect_row_counts(get_block_sizes(DocumentBlocks.of(docs, block_bytes=1000)))
        == baseline
    )
    assert len({block for _, block in baseline}) == baseline.total() > 2
    assert sum(size for size, _ in baseline) == docs.dropna(subset="doc_id").count()


def test_blocks_are_unaffected_by_source_overwrite(spark, docs, tmp_path):
    docs.write.parquet(source_path := str(tmp_path / "documents"))
    corpus = DocumentBlocks.of(spark.read.parquet(source_path), block_bytes=1000)
    baseline = collect_row_counts(get_block_sizes(corpus))
    docs.limit(0).write.mode("overwrite").parquet(source_path)
    assert collect_row_counts(get_block_sizes(corpus)) == baseline
