import random
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from dunlin.llm import gru
from dunlin.llm.arrays import GOLDEN_RATIO_64
from dunlin.llm.toxicity import EmbeddingSizes, ToxicityModel
from tests.llm.corpus import documents, make_edge_case_rows, prose, split_words

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic words used in place of real insults.
INSULTS = ["grobnik", "grobnak", "grobnul", "zarfle", "zarflo"]


def insulting(rng: random.Random, words: int) -> str:
    return " ".join(
        f"{prose(rng, words // 2, 500)} {rng.choice(INSULTS)}" for _ in range(2)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(15)
    doc_lengths = enumerate(rng.choices(range(200), k=600))
    rows = [
        (
            doc_id,
            prose(rng, num_words, 500) if doc_id % 4 else insulting(rng, num_words),
        )
        for doc_id, num_words in doc_lengths
    ]
    edge_case_labels = [(0, 0), (None, 1), (9001, None), (-5, 0), (9005, 0), (777, 1)]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + edge_case_labels,
        LABEL_SCHEMA,
    )
    return ToxicityModel.fit(
        documents(spark, rows + make_edge_case_rows()), labels_df, sample_docs=200
    )


def logistic(values):
    return 1 / (1 + np.exp(-values))


def compute_reference_score(model: ToxicityModel, text: str | None) -> float:
    """Score a text with an unbatched forward pass, one word, direction and window at a time."""
    weights = model.weights
    num_hash_buckets = EmbeddingSizes().shared
    word_index, ngram_index = (
        {feature: i for i, feature in enumerate(vocab.to_pylist())}
        for vocab in (model.words, model.grams)
    )

    def get_embedding_row(feature, key, vocab_index):
        return vocab_index.get(
            feature,
            len(vocab_index)
            + (key * int(GOLDEN_RATIO_64) % 2**64 >> 32) % num_hash_buckets,
        )

    def embed_word(word):
        if word is None:
            return np.append(weights["words"][0], np.zeros(8))
        padded = f" {word} ".encode()
        ngrams = (
            int.from_bytes(padded[i : i + size])
            for size in (3, 5)
            for i in range(len(padded) - size + 1)
        )
        char_embedding = sum(
            (
                weights["grams"][get_embedding_row(ngram, ngram, ngram_index)]
                for ngram in ngrams
            ),
            np.zeros(8),
        )
        word_row = 1 + get_embedding_row(
            word, xxhash.xxh3_64_intdigest(word.encode()), word_index
        )
        return np.append(weights["words"][word_row], char_embedding)

    def iter_hidden_states(vectors, direction):
        state = np.zeros(8)
        for vector in vectors:
            input_proj = (
                weights["input"][direction] @ vector
                + weights["gate_bias"][direction, :, 0]
            ).reshape(3, 8)
            hidden_proj = (weights["recurrent"][direction] @ state).reshape(3, 8)
            update_gate, reset_gate = logistic(input_proj[:2] + hidden_proj[:2])
            yield (
                state := update_gate * state
                + (1 - update_gate)
                * np.tanh(input_proj[2] + reset_gate * hidden_proj[2])
            )

    words = [word.lower().strip(string.punctuation) for word in split_words(text)]
    logits = []
    for start in range(0, max(len(words) - 8, 1), 24):
        vectors = list(map(embed_word, (words[start : start + 32] + [None] * 32)[:32]))
        outputs = np.hstack(
            [
                list(iter_hidden_states(vectors, 0)),
                list(iter_hidden_states(vectors[::-1], 1))[::-1],
            ]
        )
        logits.append(
            np.average(
                outputs @ weights["output"],
                weights=np.exp(outputs @ weights["attention"]),
            )
        )
    return logistic(max(logits) + weights["output_bias"][0])


def test_scores_match_reference_implementation(spark, model):
    rng = random.Random(20)
    texts = [
        make_text(rng, num_words)
        for num_words in (1, 31, 32, 33, 56, 57, 150)
        for make_text in (prose, insulting)
    ]
    docs = documents(
        spark,
        [
            *enumerate([*texts, "GROBNIK!, ... (é)"]),
            *make_edge_case_rows(long_words=500),
        ],
    )
    for text, score in docs.select("text", model.score(F.col("text"))).collect():
        assert score == pytest.approx(compute_reference_score(model, text), rel=1e-3)


def test_learns_out_of_vocabulary_features_through_hashing():
    rng = random.Random(21)
    is_toxic = np.arange(500) % 4 == 0
    texts = pa.array(
        [insulting(rng, 60) if toxic else prose(rng, 60, 500) for toxic in is_toxic]
    )
    model = ToxicityModel.train(
        texts[:400], is_toxic[:400], EmbeddingSizes(telling=0, frequent=0)
    )
    assert len(model.words) == len(model.grams) == 0
    assert ((model.score_texts(texts[400:]) > 0.5) == is_toxic[400:]).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    gradients, d_inputs = gru.forward(weights, inputs)[1](d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = gru.forward(weights, inputs)[0] @ d_logits
            values[index] += 1e-7
            after = gru.forward(weights, inputs)[0] @ d_logits
            assert (after - before) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)
            values[index] -= 1e-7


def test_classifies_unseen_texts(model):
    rng = random.Random(16)
    assert (
        model.score_texts(
            pa.array([insulting(rng, num_words) for num_words in range(0, 500, 10)])
        )
        > 0.5
    ).all()
    assert (
        model.score_texts(
            pa.array([prose(rng, num_words, 500) for num_words in range(0, 500, 10)])
        )
        < 0.5
    ).all()


def test_detects_insults_at_any_position_and_with_unseen_spelling(model):
    rng = random.Random(17)
    texts = [
        f"{prose(rng, position, 500)} Grobnik! {prose(rng, 70 - position, 500)}"
        for position in range(71)
    ]
    texts += [
        f"{prose(rng, 50_000, 500)} zarfle",
        f"{prose(rng, 30, 500)} grobnaks {prose(rng, 30, 500)}",
    ]
    assert (model.score_texts(pa.array(texts)) > 0.5).all()


def test_scores_edge_case_rows(spark, model):
    scored = (
        documents(spark, make_edge_case_rows())
        .select("doc_id", model.score(F.col("text")))
        .collect()
    )
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= score < 0.5 for _, score in scored
    )
    first, second = (score for doc_id, score in scored if doc_id == 9005)
    assert first == pytest.approx(second, rel=1e-4)
    assert dict(scored)[-5] == pytest.approx(dict(scored)[9001], rel=1e-4)


@pytest.mark.parametrize(
    "texts", [["grobnik"], ["", None]], ids=["no clean example", "no words"]
)
def test_trains_on_single_class_samples(texts):
    model = ToxicityModel.train(
        pa.array(texts), np.ones(len(texts), bool), epochs=2, steps=2
    )
    assert 0 <= model.score_texts(pa.array(["anything"]))[0] <= 1


def test_empty_training_set(spark):
    model = ToxicityModel.fit(
        empty_df := documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert empty_df.select(model.score(F.col("text"))).collect() == []
    assert model.score_texts(pa.array(["grobnik"]))[0] < 0.01
