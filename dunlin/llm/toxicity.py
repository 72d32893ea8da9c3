"""Score toxicity with a bidirectional GRU over word and character n-gram embeddings.

Each word is represented by its word embedding concatenated with the sum of its character n-gram embeddings, so
unseen spellings of a known stem still contribute. Discriminative and frequent features have dedicated embeddings,
and all others are hashed into shared buckets, so no feature is dropped. The network scores every overlapping window
of a text, and the text gets its maximum window score, so an insult isn't diluted by the surrounding text.

Labels are per document. Training therefore alternates between finding each document's highest-scoring window and
fitting the network to those windows.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.llm import gru
from dunlin.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    iter_chunk_slices,
    concat_ranges,
    unpack_binary,
)
from dunlin.llm.documents import select_documents, save
from dunlin.llm.sampling import bounded_stratified_sample
from dunlin.llm.words import Words

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
NGRAM_BYTES = (3, 5)

_EMBEDDING = 8
_HIDDEN = 8
_WINDOWS_PER_POOL = 24
_HARDEST_WINDOWS = 128
_WINDOW_BATCH_SIZE = 512
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class EmbeddingSizes:
    """Embedding table sizes. They control which features share an embedding; no feature is ever dropped.

    Attributes:
        telling: Maximum number of words, and of n-grams, given a dedicated embedding for being associated with toxicity.
        frequent: Number of most frequent words given a dedicated embedding to provide context.
        shared: Number of hash buckets for all other words, and likewise for all other n-grams.
    """

    telling: int = 8192
    frequent: int = 256
    shared: int = 4096

    def __post_init__(self) -> None:
        if min(self.telling, self.frequent) < 0 or self.shared < 1:
            raise ValueError(
                "no size may be negative, and at least one embedding must be shared"
            )


class _Inputs(NamedTuple):
    """A batch of texts encoded as network inputs. Word index 0 is reserved for padding short windows.

    Attributes:
        windows: The index of the distinct word at each time step of each window.
        window_counts: The number of windows per text, at least one.
        word_rows: The row of each distinct word in the word embedding table; 0 for padding.
        gram_rows: The rows of all distinct words' n-grams in the n-gram embedding table.
        gram_bounds: The start offset of each distinct word in `gram_rows`.
    """

    windows: np.ndarray
    window_counts: np.ndarray
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_bounds: np.ndarray

    def grams_of(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each n-gram of the given words, return its word's position in `word_indices` and its embedding row."""
        counts = self.gram_bounds[word_indices + 1] - self.gram_bounds[word_indices]
        return (
            sizes_to_parent_indices(counts),
            self.gram_rows[concat_ranges(self.gram_bounds[word_indices], counts)],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Word and n-gram vocabularies plus network weights. Shared embeddings are stored after the dedicated ones."""

    words: pa.Array
    grams: pa.Array
    weights: gru.Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_docs: int = 2000,
        sample_bytes: int = 16 << 20,
        sizes: EmbeddingSizes = EmbeddingSizes(),
        seed: int = 0,
    ) -> Self:
        """Train on a bounded sample of the labelled documents, using only their text as input.

        Labels other than 0 and 1, and labels for unknown documents, are ignored. Conflicting labels resolve to 1, and
        texts are deduplicated. If there are no toxic examples, every text scores near 0.

        Args:
            docs: The documents.
            labels: Rows of `doc_id` and `toxic`.
            sample_docs: Maximum number of sampled documents per class.
            sample_bytes: Maximum total bytes of sampled text. Documents larger than a sixteenth of this are excluded.
            sizes: The embedding table sizes.
            seed: Random seed for sampling and weight initialization.
        """
        docs = select_documents(docs)
        labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
            "toxic IN (0, 1)"
        )
        labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        labels = save(labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
        sampled_labels = F.broadcast(
            bounded_stratified_sample(
                labels, "doc_id", F.col("toxic"), sample_docs, 2 * sample_docs, seed
            )
        )
        text_bytes = F.octet_length("text")
        sample = docs.filter(text_bytes <= sample_bytes // 16).join(
            sampled_labels, "doc_id"
        )
        sample = sample.groupBy("text").agg(
            F.max("toxic").alias("toxic"), F.min("lot").alias("lot")
        )
        sample = sample.withColumn(
            "bytes", F.sum(text_bytes).over(Window.orderBy("lot", "text"))
        )
        table = (
            sample.filter(F.col("bytes") <= sample_bytes)
            .select("text", "toxic")
            .toArrow()
        )
        return cls.train(
            table["text"], table["toxic"].to_numpy() == 1, sizes, seed=seed
        )

    @classmethod
    def train(
        cls,
        texts: pa.Array,
        is_toxic: np.ndarray,
        sizes: EmbeddingSizes = EmbeddingSizes(),
        epochs: int = 4,
        steps: int = 80,
        seed: int = 0,
    ) -> Self:
        """Train on in-memory texts. Each epoch selects the highest-scoring windows, then runs `steps` Adam updates."""
        rng = np.random.default_rng(seed)
        words = _normalise_words(texts)
        model = cls._untrained(words, is_toxic, sizes, rng)
        if not is_toxic.any():
            model.weights["output"][:], model.weights["output_bias"][:] = 0, -10
            return model
        inputs = model._inputs(words)
        # There are many embeddings and each is rarely seen, so they would overfit at the full learning rate.
        # This applies most to the shared embeddings, since every word uses about a dozen of them.
        learning_rates = dict.fromkeys(model.weights, 0.02)
        for name, rate in {"words": 0.004, "grams": 0.002}.items():
            learning_rates[name] = np.full(
                (len(model.weights[name]), 1), rate, np.float32
            )
            learning_rates[name][-sizes.shared :] /= 16
        optimizer = gru.Adam(model.weights, learning_rates)
        doc_indices = sizes_to_parent_indices(inputs.window_counts)
        clean_windows = inputs.windows[:, ~is_toxic[doc_indices]]
        # The network is untrained in the first epoch, so score each window by its most discriminative word.
        vectors = model._embed(inputs, np.arange(len(inputs.word_rows)))
        scores = (vectors[:, 0] + vectors[:, _EMBEDDING])[inputs.windows].max(axis=0)
        for epoch in range(epochs):
            if epoch:
                scores = model._window_logits(inputs)
            top_windows = inputs.windows[
                :,
                np.lexsort((scores, doc_indices))[np.cumsum(inputs.window_counts) - 1],
            ]
            hard_negatives = clean_windows[
                :, np.argsort(scores[~is_toxic[doc_indices]])[-_HARDEST_WINDOWS:]
            ]
            # Add an all-padding window to each negative pool: an empty window is non-toxic regardless of the sample.
            negative_pools = [
                np.pad(pool, ((0, 0), (0, 1)))
                for pool in (hard_negatives, top_windows[:, ~is_toxic], clean_windows)
            ]
            pools, targets = [top_windows[:, is_toxic], *negative_pools], np.repeat(
                np.float32([1, 0, 0, 0]), _WINDOWS_PER_POOL
            )
            for _ in range(steps):
                batch = np.hstack(
                    [rng.choice(pool, _WINDOWS_PER_POOL, axis=1) for pool in pools]
                )
                optimizer.step(model._gradients(inputs, batch, targets))
        return model

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic. It depends only on the text, so duplicate rows score the same.

        Every window is scored, regardless of text length. A null or empty text is scored as a single empty window.
        """

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = [
                self.score_texts(texts[chunk_slice])
                for chunk_slice in iter_chunk_slices(texts, _CHUNK_BYTES)
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return toxicity(text.cast("string"))

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        inputs = self._inputs(_normalise_words(texts))
        max_logits = np.maximum.reduceat(
            self._window_logits(inputs), sizes_to_offsets(inputs.window_counts)[:-1]
        )
        return gru.sigmoid(max_logits.astype(np.float64))

    @classmethod
    def _untrained(
        cls,
        words: Words,
        is_toxic: np.ndarray,
        sizes: EmbeddingSizes,
        rng: np.random.Generator,
    ) -> Self:
        """Select the vocabularies and initialize the weights. Each embedding's first component is its feature's log ratio."""
        vocab_size = len(words.vocabulary)
        doc_indices, word_indices = np.divmod(
            pc.unique(
                pa.array(
                    sizes_to_parent_indices(words.counts) * vocab_size + words.codes
                )
            ).to_numpy(),
            max(vocab_size, 1),
        )
        counts = np.stack(
            [
                np.bincount(
                    word_indices[is_toxic[doc_indices] == label], minlength=vocab_size
                )
                for label in (False, True)
            ]
        )
        word_rows, word_log_ratios = _select_vocabulary(
            counts, words.vocabulary_hashes(), sizes
        )

        ngrams, ngram_counts = [], []
        for word_indices, ngram_keys in _extract_ngrams(words.vocabulary):
            encoded = pa.array(ngram_keys).dictionary_encode()
            ngrams.append(encoded.dictionary)
            ngram_counts.append(
                [
                    np.bincount(encoded.indices.to_numpy(), class_counts[word_indices])
                    for class_counts in counts
                ]
            )
        ngrams = pa.concat_arrays(ngrams)
        ngram_rows, ngram_log_ratios = _select_vocabulary(
            np.hstack(ngram_counts), ngrams.to_numpy(), replace(sizes, frequent=0)
        )

        def init_embeddings(log_ratios: np.ndarray) -> np.ndarray:
            noise = rng.normal(scale=0.01, size=(len(log_ratios), _EMBEDDING - 1))
            noise[-sizes.shared :] = 0
            return np.column_stack((log_ratios, noise)).astype(np.float32)

        weights = gru.init_weights(2 * _EMBEDDING, _HIDDEN, rng)
        weights |= {
            "words": init_embeddings(np.append(0, word_log_ratios)),
            "grams": init_embeddings(ngram_log_ratios / 4),
        }
        return cls(words.vocabulary.take(word_rows), ngrams.take(ngram_rows), weights)

    def _inputs(self, words: Words) -> _Inputs:
        window_counts = (
            np.maximum(-(-(words.counts - WINDOW_WORDS) // WINDOW_STRIDE), 0) + 1
        )
        doc_indices = sizes_to_parent_indices(window_counts)
        doc_offsets = sizes_to_offsets(words.counts)
        positions = (
            doc_offsets[doc_indices]
            + concat_ranges(0, window_counts) * WINDOW_STRIDE
            + np.arange(WINDOW_WORDS)[:, None]
        )
        windows = np.append(words.codes + 1, np.int32(0))[
            np.where(positions < doc_offsets[doc_indices + 1], positions, -1)
        ]
        num_buckets = len(self.weights["grams"]) - len(self.grams)
        word_rows = np.append(
            0,
            _get_embedding_indices(
                words.vocabulary, words.vocabulary_hashes(), self.words, num_buckets
            )
            + 1,
        )
        word_indices, ngrams = map(
            np.concatenate, zip(*_extract_ngrams(words.vocabulary))
        )
        ngram_rows = _get_embedding_indices(
            pa.array(ngrams), ngrams, self.grams, num_buckets
        )
        ngram_offsets = sizes_to_offsets(
            np.bincount(word_indices + 1, minlength=len(word_rows))
        )
        return _Inputs(
            windows,
            window_counts,
            word_rows,
            ngram_rows[np.argsort(word_indices, kind="stable")],
            ngram_offsets,
        )

    def _embed(self, inputs: _Inputs, word_indices: np.ndarray) -> np.ndarray:
        parent_indices, ngram_rows = inputs.grams_of(word_indices)
        ngram_sums = [
            np.bincount(parent_indices, column[ngram_rows], len(word_indices))
            for column in self.weights["grams"].T
        ]
        return np.column_stack(
            (self.weights["words"][inputs.word_rows[word_indices]], *ngram_sums)
        ).astype(np.float32)

    def _window_logits(self, inputs: _Inputs) -> np.ndarray:
        vectors = self._embed(inputs, np.arange(len(inputs.word_rows)))
        batches = np.split(
            inputs.windows,
            range(_WINDOW_BATCH_SIZE, inputs.windows.shape[1], _WINDOW_BATCH_SIZE),
            axis=1,
        )
        return np.concatenate(
            [
                gru.forward(self.weights, vectors.take(batch, axis=0).mT)[0]
                for batch in batches
            ]
        )

    def _gradients(
        self, inputs: _Inputs, windows: np.ndarray, targets: np.ndarray
    ) -> gru.Weights:
        """Compute the gradients of the mean cross-entropy loss over a batch of windows."""
        word_indices, inverse_indices = np.unique(windows, return_inverse=True)
        logits, backward = gru.forward(
            self.weights, self._embed(inputs, word_indices)[inverse_indices].mT
        )
        gradients, d_inputs = backward((gru.sigmoid(logits) - targets) / len(targets))
        d_vectors = _sum_rows(
            d_inputs.mT.reshape(-1, 2 * _EMBEDDING),
            inverse_indices.ravel(),
            len(word_indices),
        )
        parent_indices, ngram_rows = inputs.grams_of(word_indices)
        return gradients | {
            "words": _sum_rows(
                d_vectors[:, :_EMBEDDING],
                inputs.word_rows[word_indices],
                len(self.weights["words"]),
            ),
            "grams": _sum_rows(
                d_vectors[parent_indices, _EMBEDDING:],
                ngram_rows,
                len(self.weights["grams"]),
            ),
        }


def _sum_rows(rows: np.ndarray, group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T]
    ).astype(np.float32)


def _normalise_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words with leading and trailing punctuation stripped."""
    words = Words.of(texts.cast(pa.string()))
    normalised = pc.ascii_trim(
        pc.utf8_lower(words.vocabulary), string.punctuation
    ).dictionary_encode()
    return Words(
        normalised.dictionary, normalised.indices.to_numpy()[words.codes], words.counts
    )


def _extract_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the word indices and integer-packed byte n-grams of the space-padded words."""
    content, sizes = unpack_binary(pc.binary_join_element_wise("", vocabulary, "", " "))
    for length in NGRAM_BYTES:
        ngrams = np.zeros(max(len(content) - length + 1, 0), np.int64)
        for offset in range(length):
            ngrams <<= 8
            ngrams |= content[offset : offset + len(ngrams)]
        counts = np.maximum(sizes - length + 1, 0)
        yield sizes_to_parent_indices(counts), ngrams[
            concat_ranges(sizes_to_offsets(sizes)[:-1], counts)
        ]


def _hash_to_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(32)).view(
        np.int64
    ) % num_buckets


def _get_embedding_indices(
    features: pa.Array, keys: np.ndarray, vocabulary: pa.Array, num_buckets: int
) -> np.ndarray:
    """Return each feature's vocabulary index, falling back to the shared embedding that its 64-bit key hashes to."""
    rows = pc.index_in(features, vocabulary).fill_null(-1).to_numpy()
    return np.where(
        rows >= 0, rows, len(vocabulary) + _hash_to_buckets(keys, num_buckets)
    )


def _select_vocabulary(
    counts: np.ndarray, keys: np.ndarray, sizes: EmbeddingSizes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of features given dedicated embeddings, and their log ratios followed by the hash buckets'."""
    g_scores, log_ratios = _score_features(counts)
    discriminative = np.argsort(-g_scores, kind="stable")[
        : min(np.count_nonzero(log_ratios), sizes.telling)
    ]
    selected = np.union1d(
        discriminative, np.argsort(-counts.sum(axis=0), kind="stable")[: sizes.frequent]
    )
    buckets = _hash_to_buckets(np.delete(keys, selected), sizes.shared)
    bucket_counts = np.stack(
        [
            np.bincount(buckets, np.delete(class_counts, selected), sizes.shared)
            for class_counts in counts
        ]
    )
    return selected, np.append(log_ratios[selected], _score_features(bucket_counts)[1])


def _score_features(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute each feature's G-test score and log ratio from its counts in clean and toxic texts.

    The log ratio is a smoothed estimate of log(toxic rate / clean rate). Both values are 0 unless the feature is
    significantly associated with toxic texts after correcting for multiple comparisons.
    """
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    totals = counts.sum(axis=0)
    g_scores = (
        counts * np.log(np.maximum(counts, 1) / (class_priors * np.maximum(totals, 1)))
    ).sum(axis=0)
    clean_rates, toxic_rates = (counts + 4 * class_priors) / class_priors
    is_discriminative = (g_scores > np.log(len(totals) + 1)) & (
        toxic_rates > 2 * clean_rates
    )
    return g_scores * is_discriminative, np.where(
        is_discriminative, np.log(toxic_rates / clean_rates), 0
    )
