"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary made of sample text in that language. A text compresses best
with the dictionary that contains the most of its words and subwords.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.llm.arrays import ddl_to_arrow_schema
from dunlin.llm.documents import text_or_empty
from dunlin.llm.sampling import bounded_stratified_sample

UNDETERMINED = "und"
MIN_MARGIN = 0.01
DICTIONARY_BYTES = 1 << 18

_COMPRESSION_LEVEL = 5
# Compress in independent chunks; otherwise a long text would mostly back-reference itself instead of the dictionary.
_CHUNK_BYTES = 4096
_PREDICTION_SCHEMA = "lang string, margin double, rejected boolean"


class LanguagePrediction(NamedTuple):
    lang: str
    margin: float
    rejected: bool


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one compression dictionary per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_docs: int = 1000,
        total_docs: int = 100_000,
        dictionary_bytes: int = DICTIONARY_BYTES,
        model_bytes: int = 16 << 20,
        seed: int = 0,
    ) -> Self:
        """Train on the `text` and `lang` columns. Rows with no label or no letters are skipped; duplicates count once.

        Any number of languages is supported. Empty or unlabelled input produces a model with no languages.

        Args:
            docs: Labelled documents. Some label noise is tolerated.
            sample_docs: Maximum documents sampled per language. Each contributes an equal share of the dictionary.
            total_docs: Maximum documents sampled overall. Languages with the most documents are downsampled first.
            dictionary_bytes: Maximum size of each dictionary.
            model_bytes: Maximum combined size of all dictionaries. If exceeded, they are all reduced equally.
            seed: Random seed for sampling.
        """
        labelled = docs.select(
            F.col("lang").cast("string"), text_or_empty().alias("text")
        )
        labelled = labelled.filter(F.col("text").rlike(r"\p{L}"))
        sample = bounded_stratified_sample(
            labelled, "text", F.col("lang"), sample_docs, total_docs, seed
        )
        bytes_per_lang = F.least(F.lit(dictionary_bytes), model_bytes / F.col("strata"))
        excerpt_len = F.ceil(
            bytes_per_lang / F.least("stratum_rows", F.lit(sample_docs))
        ).cast("int")
        # The middle of a text is less likely to be boilerplate than either end.
        excerpt_start = (
            F.greatest((F.length("text") - excerpt_len) / 2, F.lit(0)).cast("int") + 1
        )
        excerpts = defaultdict(list)
        for lang, excerpt in sample.select(
            "lang", F.substring("text", excerpt_start, excerpt_len)
        ).collect():
            excerpts[lang].append(excerpt)
        excerpts = {
            lang: list(dict.fromkeys(texts)) for lang, texts in sorted(excerpts.items())
        }
        max_bytes = min(dictionary_bytes, model_bytes // max(len(excerpts), 1))
        return cls(
            {
                lang: text[:max_bytes]
                for lang, text in _concat_excerpts(_drop_mislabelled(excerpts)).items()
            }
        )

    def identify(self, text: Column, min_margin: float = MIN_MARGIN) -> Column:
        """Predict the language that compresses the text best, as a struct of `lang`, `margin` and `rejected`.

        The margin, from 0 to 1, is the fraction of bytes saved relative to the second-best language or to using no
        dictionary, whichever saving is smaller. Texts with a margin below `min_margin`, such as gibberish or unknown
        languages, are rejected. Ties have margin 0 and resolve to the first language in code-point order. Texts are
        never truncated. Null texts and texts with no letters are labelled `und` and rejected, as is every text if the
        model has no languages.
        """
        dictionaries = self.dictionaries
        prediction_type = pa.struct(ddl_to_arrow_schema(_PREDICTION_SCHEMA))

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            classifier = _Classifier(dictionaries, min_margin)
            for texts in batches:
                yield pa.array(
                    [classifier.judge(text.as_py() or "") for text in texts],
                    prediction_type,
                )

        return classify(text.cast("string"))

    def accepted(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Return the rows whose `text` is not rejected, unchanged.

        Each row is classified on its text alone. Empty input returns an empty result.
        """
        return docs.filter(~self.identify(F.col("text"), min_margin)["rejected"])


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self._compressors = {
            lang: _build_compressor(content) for lang, content in dictionaries.items()
        }
        self._plain = _build_compressor(b"")
        self._min_margin = min_margin

    def judge(self, text: str) -> LanguagePrediction:
        if not self._compressors or not any(map(str.isalpha, text)):
            return LanguagePrediction(UNDETERMINED, 0.0, True)
        content = text.encode()
        chunks = [
            content[start : start + _CHUNK_BYTES]
            for start in range(0, len(content), _CHUNK_BYTES)
        ]

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(map(len, map(compressor.compress, chunks)))

        (best_size, lang), *others = sorted(
            (compressed_size(comp), lang) for lang, comp in self._compressors.items()
        )
        margin = max(
            1
            - best_size
            / min([compressed_size(self._plain), *(size for size, _ in others)]),
            0.0,
        )
        return LanguagePrediction(lang, margin, margin < self._min_margin)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Use the same parameters for every language, regardless of dictionary size.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=DICTIONARY_BYTES,
        min_match=4,
        write_content_size=False,
        write_dict_id=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _concat_excerpts(excerpts: Mapping[str, list[str]]) -> dict[str, bytes]:
    return {
        lang: "\n".join(texts).encode() for lang, texts in excerpts.items() if texts
    }


def _drop_mislabelled(excerpts: Mapping[str, list[str]]) -> dict[str, list[str]]:
    """Drop excerpts whose label is not confirmed by two-fold cross-validation.

    A language keeps all its excerpts if no more than half of them are confirmed.
    """
    confirmed = defaultdict(list)
    for fold in (0, 1):
        classifier = _Classifier(
            _concat_excerpts(
                {lang: texts[fold::2] for lang, texts in excerpts.items()}
            ),
            MIN_MARGIN,
        )
        for lang, texts in excerpts.items():
            predictions = (
                (text, classifier.judge(text)) for text in texts[1 - fold :: 2]
            )
            confirmed[lang] += [
                text
                for text, pred in predictions
                if pred.lang == lang and not pred.rejected
            ]
    return {
        lang: texts if 2 * len(texts) > len(excerpts[lang]) else excerpts[lang]
        for lang, texts in confirmed.items()
    }
