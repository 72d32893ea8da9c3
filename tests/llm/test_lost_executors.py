"""Test that multi-pass operators return the same results when Spark recomputes lost shuffle output."""

import random

import pytest

from dunlin.llm.collocations import PhraseMiner
from dunlin.llm.conversations import RepairedConversations
from dunlin.llm.decontamination import Winnowing
from dunlin.llm.jaccard_join import JaccardJoin
from dunlin.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpus import documents, prose
from tests.support import losing_shuffles

# Expressions that convert documents to synthetic chat turns.
TURN_EXPRS = [
    "doc_id % 9 AS conv_id",
    "doc_id AS turn",
    "if(doc_id % 5 < 3, 'user', 'assistant') AS role",
    "text",
]

OPERATORS = {
    "repeated windows": lambda docs: remove_repeated_windows(
        docs, window=3, block_bytes=2000
    ),
    "near copies": lambda docs: JaccardJoin(block_bytes=2000).components(docs),
    "benchmark overlap": lambda docs: Winnowing().overlaps(
        docs, docs.filter("doc_id < 20").selectExpr("doc_id AS item_id", "text")
    ),
    "conversations": lambda docs: RepairedConversations.of(
        docs.selectExpr(*TURN_EXPRS), segment_turns=8
    ).report(),
    "collocations": lambda docs: PhraseMiner(min_count=3, top=50)
    .mine(docs.selectExpr("'en' AS lang", "text"))
    .phrases,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_loss(spark, name):
    rng = random.Random(32)
    texts = [prose(rng, rng.randrange(1, 30)) for _ in range(100)]
    docs = documents(spark, list(enumerate(rng.choices(texts, k=200))))
    expected = sorted(OPERATORS[name](docs).collect())
    with losing_shuffles(spark):
        assert sorted(OPERATORS[name](docs).collect()) == expected != []
