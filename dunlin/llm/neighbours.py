"""Approximate nearest neighbours by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A rotation learned by iterative quantization (Gong and Lazebnik, 2011) encodes each vector as a 64-bit code. The code
is split into m substrings, each with its own hash table. Two codes that differ in at most r bits differ in at most
r / m bits of some substring, so probing every table to that radius finds all codes within Hamming radius r. These
candidates are then reranked by exact distance.

The index is sharded by id, so duplicate vectors are spread across all shards. Each task searches one shard for one
block of queries and emits only the top k results per query.

Shards are searched in batches of increasing size, and each query's current k-th smallest distance is used as an upper
bound in the next batch. Most shards are therefore probed with a bound already tightened by many other shards, and the
number of rows emitted per query grows logarithmically with the number of shards.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.arrays import to_contiguous_array, sizes_to_offsets, concat_ranges
from dunlin.llm.documents import save
from dunlin.llm.sampling import bounded_stratified_sample
from dunlin.operators.ranking import top_rows

CODE_BITS = 64
# A margin that puts every code within the radius, making the search exact.
EXHAUSTIVE = math.inf

_ROTATION_STEPS = 30
# Each batch multiplies the total number of shards searched by this factor.
_SHARD_BATCH_GROWTH = 8


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes a vector as the sign bits of its projections after subtracting `centre`."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 0) -> Self:
        """Learn a rotation of the principal components that minimises the sample's binary quantization error."""
        centre = sample.mean(axis=0)
        centred = sample - centre
        components = np.linalg.eigh(centred.T @ centred)[1][:, -CODE_BITS:]
        reduced = centred @ components
        rotation = _nearest_rotation(
            np.random.default_rng(seed).normal(size=(reduced.shape[1], CODE_BITS))
        )
        for _ in range(_ROTATION_STEPS):
            rotation = _nearest_rotation(reduced.T @ np.sign(reduced @ rotation))
        return cls(centre, components @ rotation)

    @classmethod
    def unlearned(cls, dim: int) -> Self:
        """Create a random projection coder, identical in every task, for a dimension with too few samples to fit."""
        return cls(
            np.zeros(dim), np.random.default_rng(dim).normal(size=(dim, CODE_BITS))
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return (
            np.packbits((vectors - self.centre) @ self.projection > 0, axis=1)
            .view(np.uint64)
            .ravel()
        )


class SubstringTables:
    """One hash table per code substring. Substrings have about log2(len(codes)) bits, so buckets hold about one row."""

    def __init__(self, codes: np.ndarray):
        num_tables = math.ceil(CODE_BITS / max(math.log2(len(codes) + 1), 4))
        self._size = len(codes)
        self._tables = []
        for low, high in pairwise(
            CODE_BITS * i // num_tables for i in range(num_tables + 1)
        ):
            values = np.arange(1 << high - low)
            substrings = (codes >> np.uint64(low)).view(np.int64) & values[-1]
            offsets = sizes_to_offsets(np.bincount(substrings, minlength=len(values)))
            flip_masks = [
                values[np.bitwise_count(values) == bits]
                for bits in range(CODE_BITS // num_tables + 1)
            ]
            self._tables.append(
                (
                    low,
                    int(values[-1]),
                    flip_masks,
                    offsets,
                    np.argsort(substrings, kind="stable"),
                )
            )

    def probe(self, code: int) -> Iterator[np.ndarray]:
        """Yield unseen row indices for each radius from 0, so that all rows within that radius have been yielded."""
        is_unseen = np.ones(self._size, bool)
        for radius in range(CODE_BITS + 1):
            bits, table_index = divmod(radius, len(self._tables))
            low, mask, flip_masks, offsets, rows = self._tables[table_index]
            buckets = flip_masks[bits] ^ (code >> low & mask)
            candidates = rows[
                concat_ranges(offsets[buckets], offsets[buckets + 1] - offsets[buckets])
            ]
            candidates = candidates[is_unseen[candidates]]
            is_unseen[candidates] = False
            yield candidates


class SearchMetrics:
    """Tracks how much of the index a search scans, for tuning its margin. Re-executed tasks are counted again."""

    def __init__(self, spark: SparkSession):
        self.pairs, self.probed, self.reranked = (
            spark.sparkContext.accumulator(0) for _ in range(3)
        )

    def shares(self) -> tuple[float, float]:
        """Return the fractions of all query-vector pairs so far that were probed and that were reranked."""
        pairs = max(self.pairs.value, 1)
        return self.probed.value / pairs, self.reranked.value / pairs


@dataclass(frozen=True)
class VectorIndex:
    """An index of all valid vectors and their binary codes, persisted to shared storage.

    A vector is excluded, both as a candidate and as a query, if it or its `vec_id` is null, if it is empty or all
    zeros, or if it has a null or non-finite component. Vectors of any dimension are indexed, and a query is compared
    with those of the same dimension. Duplicate rows count as one neighbour, and other columns are ignored. An empty
    index returns no results.
    """

    rows: DataFrame
    coders: Mapping[int, BinaryCoder]
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 10_000,
        shard_rows: int = 1 << 14,
        seed: int = 0,
    ) -> Self:
        """Build an index from `vec_id` and `embedding`. Rotations are fitted on at most `sample_rows` rows in total."""
        vectors = _filter_valid_vectors(vectors)
        sample = bounded_stratified_sample(
            vectors, "vec_id", F.size("embedding"), sample_rows, sample_rows, seed
        )
        samples = (
            matrix
            for _, matrix in _group_by_dimension(
                sample.select("embedding").toArrow()["embedding"]
            ).values()
        )
        # Requiring CODE_BITS rows per coder keeps the combined size of the rotations within the size of the sample.
        coders = {
            matrix.shape[1]: BinaryCoder.fit(matrix, seed)
            for matrix in samples
            if len(matrix) >= CODE_BITS
        }

        @F.arrow_udf("long")
        def encode(embeddings: pa.Array) -> pa.Array:
            codes = np.empty(len(embeddings), np.uint64)
            for dim, (indices, matrix) in _group_by_dimension(embeddings).items():
                codes[indices] = _coder(coders, dim).encode(matrix)
            return pa.array(codes.view(np.int64))

        encoded = save(vectors.withColumn("code", encode("embedding")))
        return cls(encoded, coders, max(1, math.ceil(encoded.count() / shard_rows)))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        margin: float = 1.5,
        block_rows: int = 1 << 14,
        effort: SearchMetrics | None = None,
    ) -> DataFrame:
        """Return up to `k` approximate nearest neighbours per query, excluding the query's own `vec_id`.

        Args:
            queries: DataFrame with `vec_id` and `embedding` columns.
            k: Number of neighbours per query. If fewer exist, all are returned.
            margin: Trades speed for recall. A query's Hamming radius is the expected Hamming distance of a vector as
                close as its current k-th nearest neighbour, plus `margin` standard deviations.
            block_rows: Average number of queries a task holds at a time.
            effort: Optional metrics that accumulate the probed and reranked row counts as the result is computed.

        Returns:
            `query_id`, 1-based `rank`, `vec_id` and `score`, the Euclidean distance in double precision. Ties go to the
            smaller `vec_id`.
        """
        coders = self.coders
        queries = _filter_valid_vectors(queries)
        num_blocks = max(1, math.ceil(queries.count() / block_rows))
        queries = queries.withColumn("block", _hash_partition_id(num_blocks))
        sharded = self.rows.withColumn("shard", _hash_partition_id(self.shards))

        def search_batch(shards: range, bounded_queries: DataFrame) -> DataFrame:
            candidates = sharded.filter(F.col("shard").between(shards[0], shards[-1]))
            candidates = candidates.withColumn(
                "block", _explode_range(range(num_blocks))
            ).groupBy("shard", "block")
            query_groups = bounded_queries.withColumn(
                "shard", _explode_range(shards)
            ).groupBy("shard", "block")
            return candidates.cogroup(query_groups).applyInArrow(
                lambda shard, block: _search_shard(
                    shard, block, coders, k, margin, effort
                ),
                "query_id long, vec_id long, score double",
            )

        first_batch, *remaining_batches = _plan_shard_batches(self.shards)
        nearest = _select_top_k(
            search_batch(first_batch, queries.withColumn("bound", F.lit(math.inf))), k
        )
        for shards in remaining_batches:
            nearest = save(nearest)
            bounds = nearest.filter(F.col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS bound"
            )
            batch_results = search_batch(
                shards,
                queries.join(bounds, "vec_id", "left").fillna({"bound": math.inf}),
            )
            nearest = _select_top_k(batch_results.unionByName(nearest.drop("rank")), k)
        return nearest


def recall(results: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours (e.g. from an `EXHAUSTIVE` search) in `results`, or 1 if none exist."""
    hits = exact.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _plan_shard_batches(num_shards: int) -> list[range]:
    batches = [range(min(_SHARD_BATCH_GROWTH, num_shards))]
    while (start := batches[-1].stop) < num_shards:
        batches.append(range(start, min(start * _SHARD_BATCH_GROWTH, num_shards)))
    return batches


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    nearest = top_rows(deduplicated, ["query_id"], ["score", "vec_id"], k, "rank")
    return nearest.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _group_by_dimension(
    embeddings: pa.Array | pa.ChunkedArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each embedding dimension to the row indices of its vectors and a matrix of those vectors."""
    embeddings = to_contiguous_array(embeddings)
    groups = {}
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        indices = np.flatnonzero(dims == dim)
        groups[dim] = indices, embeddings.take(indices).flatten().to_numpy().astype(
            np.float64
        ).reshape(-1, dim)
    return groups


def _coder(coders: Mapping[int, BinaryCoder], dim: int) -> BinaryCoder:
    return coders.get(dim) or BinaryCoder.unlearned(dim)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _search_shard(
    shard: pa.Table,
    queries: pa.Table,
    coders: Mapping[int, BinaryCoder],
    k: int,
    margin: float,
    effort: SearchMetrics | None,
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    shard_by_dim = _group_by_dimension(shard["embedding"])
    queries_by_dim = _group_by_dimension(queries["embedding"])
    for dim in shard_by_dim.keys() & queries_by_dim.keys():
        (shard_idx, vectors), (query_idx, query_vectors) = (
            shard_by_dim[dim],
            queries_by_dim[dim],
        )
        searcher = _Searcher(
            shard.select(["vec_id", "code"]).take(shard_idx),
            vectors,
            _coder(coders, dim),
            k,
            margin,
        )
        query_ids = queries["vec_id"].to_numpy()[query_idx]
        bounds = queries["bound"].take(query_idx).to_pylist()
        for query_id, query, bound in zip(query_ids, query_vectors, bounds):
            ids, distances = searcher.nearest(query_id, query, bound)
            results.append((np.full(len(ids), query_id), ids, distances))
        if effort:
            effort.pairs.add(len(shard_idx) * len(query_idx))
            effort.probed.add(searcher.probed)
            effort.reranked.add(searcher.reranked)
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


class _Searcher:
    def __init__(
        self,
        shard: pa.Table,
        vectors: np.ndarray,
        coder: BinaryCoder,
        k: int,
        margin: float,
    ):
        self.probed = self.reranked = 0
        self._ids = shard["vec_id"].to_numpy()
        self._vectors = vectors
        self._codes = shard["code"].to_numpy().view(np.uint64)
        self._tables = SubstringTables(self._codes)
        norms = np.linalg.norm(self._vectors - coder.centre, axis=1)
        self._shortest = float(norms.min())
        self._longest = float(norms.max())
        self._coder = coder
        self._k = k
        self._margin = margin

    def nearest(
        self, query_id: int, query: np.ndarray, bound: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of up to k nearest neighbours within distance `bound` of the query.

        The probe radius grows one bit at a time until it reaches the search radius, which shrinks as closer neighbours
        are found.
        """
        code = self._coder.encode(query[None])[0]
        norm = float(np.linalg.norm(query - self._coder.centre))
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        radius = self._radius(norm, bound)
        for probe_radius, rows in enumerate(self._tables.probe(int(code))):
            self.probed += len(rows)
            rows = rows[
                (np.bitwise_count(self._codes[rows] ^ code) <= radius)
                & (self._ids[rows] != query_id)
            ]
            self.reranked += len(rows)
            new_distances = np.sqrt(np.square(self._vectors[rows] - query).sum(axis=1))
            is_near = new_distances <= bound
            if is_near.any():
                ids = np.append(ids, self._ids[rows[is_near]])
                distances = np.append(distances, new_distances[is_near])
                order = np.lexsort((ids, distances))
                top_k = order[
                    np.sort(np.unique(ids[order], return_index=True)[1])[: self._k]
                ]
                ids, distances = ids[top_k], distances[top_k]
                if len(ids) == self._k:
                    bound = float(distances[-1])
                    radius = self._radius(norm, bound)
            if probe_radius >= radius:
                break
        return ids, distances

    def _radius(self, norm: float, distance: float) -> float:
        """Return the Hamming radius for vectors within `distance` of a query. Bits flip with probability angle / pi."""
        # Choose the norm within the shard's range that maximises the angle at this distance.
        candidate_norm = min(
            max(math.sqrt(max(norm**2 - distance**2, 0)), self._shortest), self._longest
        )
        if not norm * candidate_norm or distance == math.inf:
            return CODE_BITS
        cosine = (norm**2 + candidate_norm**2 - distance**2) / (
            2 * norm * candidate_norm
        )
        flip_prob = math.acos(min(max(cosine, -1), 1)) / math.pi
        return (
            CODE_BITS * flip_prob
            + self._margin * max(math.sqrt(CODE_BITS * flip_prob * (1 - flip_prob)), 1)
            + 1
        )
