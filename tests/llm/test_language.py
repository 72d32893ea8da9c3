import random

import pytest
import zstandard
from pyspark.sql import functions as F

from dunlin.llm.language import DICTIONARY_BYTES, UNDETERMINED, LanguageModel
from tests.llm.corpus import documents

SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages with some syllables in common.
SYLLABLES = {
    "aa": "ka lo mi tu an es ri",
    "bb": "sch ung ei an es ber öl",
    "cc": "que ión an es la rro ña",
}


def generate_sentence(rng: random.Random, lang: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(12)
    langs = list(SYLLABLES) * 100
    # Add label noise: every 20th row gets a random label.
    rows = [
        (n, generate_sentence(rng, lang, 60), lang if n % 20 else rng.choice(langs))
        for n, lang in enumerate(langs)
    ]
    return documents(
        spark,
        [
            *rows,
            *rows[:5],
            (None, None, "aa"),
            (900, "123", "digits"),
            (901, "kalo", None),
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled, sample_docs=80, dictionary_bytes=20_000)


def predict_languages(spark, model, texts):
    predictions = documents(spark, list(enumerate(texts))).select(
        model.identify(F.col("text")).alias("verdict")
    )
    return [row.verdict for row in predictions.collect()]


def test_dictionaries_are_bounded_and_deterministic(labelled, model):
    assert list(model.dictionaries) == list(SYLLABLES)
    assert all(
        10_000 < len(content) <= 20_000 for content in model.dictionaries.values()
    )
    assert (
        LanguageModel.fit(
            labelled.repartition(3), sample_docs=80, dictionary_bytes=20_000
        )
        == model
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(13)
    langs = list(SYLLABLES) * 30
    predictions = predict_languages(
        spark,
        model,
        [generate_sentence(rng, lang, rng.randrange(12, 200)) for lang in langs],
    )
    assert [prediction.lang for prediction in predictions] == langs
    assert not any(prediction.rejected for prediction in predictions)


def test_predictions_match_brute_force_compression(spark, model):
    frame_options = {
        "write_content_size": False,
        "write_dict_id": False,
        "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    }
    settings = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=4096, dict_size=DICTIONARY_BYTES, min_match=4, **frame_options
    )

    def get_compressed_size(content, dictionary):
        options = {}
        if dictionary:
            options["dict_data"] = zstandard.ZstdCompressionDict(
                dictionary, zstandard.DICT_TYPE_RAWCONTENT
            )
            options["dict_data"].precompute_compress(compression_params=settings)
        chunks = (
            content[start : start + 4096] for start in range(0, len(content), 4096)
        )
        return sum(
            len(
                zstandard.ZstdCompressor(
                    compression_params=settings, **options
                ).compress(c)
            )
            for c in chunks
        )

    rng, expected = random.Random(18), []
    texts = [
        " ".join(
            generate_sentence(rng, lang, rng.choice([1, 8, 700])) for lang in SYLLABLES
        )
        for _ in range(30)
    ]
    for content in map(str.encode, texts):
        sizes = {
            lang: get_compressed_size(content, dictionary)
            for lang, dictionary in model.dictionaries.items()
        }
        best_lang = min(sizes, key=sizes.get)
        margin = max(
            1
            - sizes.pop(best_lang)
            / min(get_compressed_size(content, b""), *sizes.values()),
            0,
        )
        expected.append((best_lang, margin, margin < 0.01))
    assert list(map(tuple, predict_languages(spark, model, texts))) == expected
    assert {rejected for *_, rejected in expected} == {False, True}


def test_model_size_is_bounded_with_many_labels(spark, labelled):
    rng = random.Random(19)
    rare_label_rows = [
        (1000 + n, "".join(rng.choices("dfhjpvwxyz ", k=300)), f"x{n}")
        for n in range(1100)
    ]
    model = LanguageModel.fit(
        labelled.unionByName(documents(spark, rare_label_rows, SCHEMA)),
        model_bytes=1 << 20,
    )
    assert (
        len(model.dictionaries) == 1103
        and sum(map(len, model.dictionaries.values())) <= 1 << 20
    )
    assert [
        prediction.lang
        for prediction in predict_languages(
            spark, model, [generate_sentence(rng, "bb", 100), rare_label_rows[7][1]]
        )
    ] == ["bb", "x7"]


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(14)
    assert (
        predict_languages(
            spark,
            model,
            [
                f"{generate_sentence(rng, 'aa', 3000)} {generate_sentence(rng, 'cc', 40_000)}"
            ],
        )[0].lang
        == "cc"
    )


def test_rejects_uninformative_text_and_unknown_languages(spark, model):
    texts = [None, "", " \n", "12 + 34 ½", "z", "съешь же ещё этих булок"]
    *non_alphabetic, tie, unknown_language = predict_languages(spark, model, texts)
    assert set(map(tuple, non_alphabetic)) == {(UNDETERMINED, 0.0, True)}
    assert tuple(tie) == ("aa", 0.0, True)
    assert unknown_language.rejected and unknown_language.lang in SYLLABLES


def test_accepted_rows_are_unchanged(labelled, model):
    assert (
        model.accepted(labelled).collect() == labelled.filter("doc_id < 900").collect()
    )


def test_empty_training_set(spark):
    model = LanguageModel.fit(empty_df := documents(spark, [], SCHEMA))
    assert model.accepted(empty_df).collect() == []
    assert predict_languages(spark, model, ["kalo"])[0].lang == UNDETERMINED
