"""An exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

A corpus is too large for one tree, so the sets are first partitioned into overlapping *cells* such that any two
similar sets share a cell.

1. Order shingles by their estimated corpus frequency. Two similar sets must share one of their rarest shingles
   (prefix filtering, Xiao et al., 2008), so a set whose prefix has only unique shingles has no matches, and frequent
   boilerplate generates no candidate pairs.
2. Deduplicate identical sets into an equivalence *class*, represented by its smallest id.
3. Assign the classes that share a rare shingle to the cell of the smallest class id among them. Each set is shuffled
   once per cell rather than once per shingle.

Within each cell, a `CountTree` prunes pairs by bounding their overlap, and the remaining candidates are verified on
the full sets. Cells too large for one task are split into *tiles*. Connected components need no edges between sets
that are already connected, so a large cluster of near-duplicates takes linear time: overlapping tiles connect the
cluster, and only the sets left outside its component are compared with the other tiles.

Shingles are compared by a 64-bit hash of their words.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.llm.arrays import (
    changes,
    to_list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    runs,
    unpack_binary,
    rebatch_by_keys,
    window_hashes,
)
from dunlin.llm.blocks import BLOCK_BYTES, DocumentBlocks, Columns
from dunlin.llm.count_min import CountMinSketch
from dunlin.llm.count_tree import CountTree, count_vectors
from dunlin.llm.documents import select_documents, save, saved
from dunlin.llm.words import TYPICAL_WORD_BYTES, Words
from dunlin.operators.components import connected_components
from dunlin.operators.joins import lookup_join
from dunlin.operators.ranking import keep_first

# Sets with more shingles than this occupy multiple slots in a tile.
_SHINGLES_PER_SLOT = 1024


class _ShingleSets(NamedTuple):
    """The sorted, distinct shingles of each document, concatenated into one flat array."""

    doc_id: np.ndarray
    shingles: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents by the Jaccard similarity of their word shingle sets, ignoring ASCII case.

    A text shorter than one shingle yields a single shingle of all its words. A null text, or one with no words, has
    an empty set and matches nothing. Texts are never truncated, and the `percent` threshold is inclusive. Rows with
    the same id are deduplicated, keeping the text that sorts first. Rows with a null id are dropped, other columns
    are ignored, and empty input returns an empty result.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Similarity threshold. Two sets match if 100 * intersection >= percent * union.
        tile_sets: Average number of sets per tile.
        block_bytes: Bytes of text that a task holds in memory at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_sets: int = 256
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's `n_shingles`, `class_id` and `component_id` (the smallest id in its component)."""
        with self._cells(docs) as (classes, sets, members):
            roots = connected_components(
                self._links(
                    _assign_overlapping_tiles(members, self.tile_sets),
                    sets,
                    spanning=True,
                )
            )
            with saved(
                _build_tile_pairs(
                    _with_component_labels(members.filter("crowded"), roots),
                    self.tile_sets,
                )
            ) as tile_pairs:
                if not tile_pairs.isEmpty():
                    roots = connected_components(
                        roots.union(self._links(tile_pairs, sets, spanning=True))
                    )
        with_roots = lookup_join(classes, roots.toDF("class_id", "root"), ["class_id"])
        return with_roots.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, class_id) AS component_id",
            "class_id",
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's `n_shingles` and `class_id`, and all matching class pairs as `class_id` < `other_id`.

        Unlike `components`, the output grows quadratically with the size of a near-duplicate cluster.
        """
        with self._cells(docs) as (classes, sets, members):
            labelled = members.withColumn("label", F.col("class_id"))
            tiles = _assign_overlapping_tiles(
                members.filter("NOT crowded"), self.tile_sets
            )
            tiles = tiles.unionByName(
                _build_tile_pairs(labelled.filter("crowded"), self.tile_sets)
            )
            return classes, save(self._links(tiles, sets, spanning=False).distinct())

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest id in each connected component, with all its original columns."""
        kept_ids = (
            self.components(docs).filter("doc_id = component_id").select("doc_id")
        )
        source_rows = (
            select_documents(docs, F.struct("*").alias("row"))
            .drop("text")
            .repartition("doc_id")
        )
        sort_keys = [
            F.coalesce("row.text", F.lit("")),
            F.col("row").dropFields("text").cast("string"),
        ]
        return (
            keep_first(source_rows, ["doc_id"], sort_keys)
            .join(kept_ids, "doc_id")
            .select("row.*")
        )

    @contextmanager
    def _cells(
        self, docs: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
        """Yield each document's class, the candidate sets that pass the prefix filter, and each cell's members."""
        blocks = DocumentBlocks.of(docs, self.block_bytes)
        schema = "doc_id long, n_shingles long, digest binary, shingles binary, rarest array<long>, leading int"
        sketch = CountMinSketch.sized_for(blocks.text_bytes / TYPICAL_WORD_BYTES)
        with saved(sketch.scan(blocks, self._sets, self._prefixes, schema)) as sets:
            candidates = sets.filter("digest IS NOT NULL")
            class_ids = candidates.groupBy("digest").agg(
                F.min("doc_id").alias("class_id")
            )
            with_class = lookup_join(
                candidates.select("doc_id", "n_shingles", "digest"),
                class_ids,
                ["digest"],
                "inner",
            )
            singletons = sets.filter("digest IS NULL").selectExpr(
                "doc_id", "n_shingles", "doc_id AS class_id"
            )
            classes = save(singletons.unionByName(with_class.drop("digest")))
            candidates = candidates.withColumnRenamed("doc_id", "class_id")
            distinct_sets = candidates.join(
                classes.filter("doc_id = class_id").select("class_id"), "class_id"
            )
            with saved(_build_cell_members(distinct_sets, self.tile_sets)) as members:
                yield classes, candidates.select("class_id", "shingles"), members

    def _sets(self, docs: pa.Table) -> tuple[np.ndarray, _ShingleSets]:
        docs = docs.filter(changes(docs["doc_id"].to_numpy()))
        words = Words.of(pc.ascii_lower(docs["text"]))
        width = self.shingle_words
        # Pad short texts to one full shingle with a sentinel value that represents no word.
        padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        hashes = np.insert(
            words.hashes(), np.repeat(np.cumsum(words.counts), padding), 1
        )
        padded_lengths = words.counts + padding
        shingle_counts = np.maximum(padded_lengths - width + 1, 0)
        shingles = window_hashes(hashes, width)[
            concat_ranges(sizes_to_offsets(padded_lengths)[:-1], shingle_counts)
        ]
        for start, end in pairwise(sizes_to_offsets(shingle_counts).tolist()):
            shingles[start:end].sort()
        doc_idx = sizes_to_parent_indices(shingle_counts)
        is_new = changes(doc_idx, shingles)
        sets = _ShingleSets(
            docs["doc_id"].to_numpy(),
            shingles[is_new],
            np.bincount(doc_idx[is_new], minlength=len(docs)),
        )
        return sets.shingles, sets

    def _prefixes(
        self, docs: pa.Table, sets: _ShingleSets, frequencies: np.ndarray
    ) -> Columns:
        """Compute each candidate set's prefix: its `rarest` shingles, at least one of which any match must share.

        In the smaller set of a pair, that shingle is among the first `leading` entries. Shingles that occur only once
        in the corpus are excluded.
        """
        offsets = sizes_to_offsets(sets.sizes)
        sizes = sets.sizes
        n_unique = np.diff(sizes_to_offsets(frequencies == 1)[offsets])
        prefix_len = np.minimum(sizes * (100 - self.percent) // 100 + 1, sizes)
        short_prefix_len = sizes * (100 - self.percent) // (100 + self.percent) + 1
        digests = [None] * len(sizes)
        packed_sets = [None] * len(sizes)
        rarest = [np.empty(0, np.uint64)]
        for i in np.flatnonzero(n_unique < prefix_len):
            span = slice(offsets[i], offsets[i + 1])
            packed_sets[i] = sets.shingles[span].tobytes()
            digests[i] = xxhash.xxh3_128_digest(packed_sets[i])
            rarest.append(
                sets.shingles[span][
                    np.argsort(frequencies[span], kind="stable")[
                        n_unique[i] : prefix_len[i]
                    ]
                ]
            )
        return {
            "doc_id": sets.doc_id,
            "n_shingles": sizes,
            "digest": digests,
            "shingles": packed_sets,
            "rarest": to_list_array(
                np.concatenate(rarest).view(np.int64),
                np.maximum(prefix_len - n_unique, 0),
            ),
            "leading": np.maximum(short_prefix_len - n_unique, 0),
        }

    def _links(self, tiles: DataFrame, sets: DataFrame, spanning: bool) -> DataFrame:
        keys = ["cell", "tile", "other_tile"]
        with_shingles = lookup_join(tiles, sets, ["class_id"], "inner").repartition(
            *keys
        )
        search = partial(_search_tiles, keys, self.percent, spanning)
        return with_shingles.sortWithinPartitions(*keys, "class_id").mapInArrow(
            search, "class_id long, other_id long"
        )


def _build_cell_members(classes: DataFrame, tile_sets: int) -> DataFrame:
    """Assign classes to cells, returning one row per `cell` and class.

    `places` is the class's slot count, `total` is the cell's slot count, and `crowded` flags cells larger than a tile.
    """
    n_slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT).alias("places")
    postings = classes.select(
        "class_id",
        n_slots,
        "leading",
        F.posexplode("rarest").alias("position", "shingle"),
    )
    # A shingle outside every set's `leading` prefix can't be the first one that a matching pair shares.
    cell = F.expr("min(if(position < leading, class_id, NULL)) AS cell")
    shared = (
        postings.groupBy("shingle")
        .agg(cell, F.count("*").alias("sets"))
        .filter("sets > 1 AND cell IS NOT NULL")
    )
    members = (
        lookup_join(postings, shared, ["shingle"], "inner")
        .select("cell", "class_id", "places")
        .distinct()
    )
    cell_sizes = members.groupBy("cell").agg(F.sum("places").alias("total"))
    return lookup_join(members, cell_sizes, ["cell"], "inner").withColumn(
        "crowded", F.col("total") > tile_sets
    )


def _hash_to_tile(n_tiles: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("class_id", F.lit(seed)), n_tiles)


def _assign_overlapping_tiles(members: DataFrame, tile_sets: int) -> DataFrame:
    """Assign sets to tiles. A small cell is one tile; larger cells hash each set to two tiles to connect the tiles."""
    n_tiles = F.when(
        F.col("crowded"), F.ceil(2 * F.col("total") / tile_sets)
    ).otherwise(1)
    tiles = members.select(
        "cell",
        "class_id",
        F.explode(
            F.array_distinct(
                F.array(_hash_to_tile(n_tiles, 0), _hash_to_tile(n_tiles, 1))
            )
        ),
    )
    return tiles.selectExpr(
        "cell", "col AS tile", "col AS other_tile", "class_id", "class_id AS label"
    )


def _with_component_labels(members: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = members.join(roots.toDF("class_id", "root"), "class_id", "left")
    return with_roots.withColumn("label", F.coalesce("root", "class_id"))


def _build_tile_pairs(members: DataFrame, tile_sets: int) -> DataFrame:
    """Build tile pairs that cover every pair of sets in a cell, unless both have the cell's most common `label`.

    Sets with other labels go in the lowest-numbered tiles, each of which is paired with every other tile.
    """
    label_sizes = members.groupBy("cell", "label").agg(F.sum("places").alias("places"))
    layout = label_sizes.groupBy("cell").agg(
        F.max(F.struct("places", "label"))["label"].alias("commonest"),
        F.ceil((F.sum("places") - F.max("places")) / tile_sets).alias("open"),
        F.ceil(F.max("places") / tile_sets).alias("settled"),
    )
    members = lookup_join(members, layout.filter("open > 0"), ["cell"], "inner")
    is_dominant = F.col("label") == F.col("commonest")
    other_tiles = F.col("open")
    dominant_tiles = F.col("settled")
    tile = F.when(
        is_dominant, other_tiles + _hash_to_tile(dominant_tiles, 2)
    ).otherwise(_hash_to_tile(other_tiles, 2))
    paired_tiles = F.sequence(
        F.lit(0),
        F.when(is_dominant, other_tiles).otherwise(other_tiles + dominant_tiles) - 1,
    )
    pairs = members.select(
        "cell",
        "class_id",
        "label",
        tile.alias("own"),
        F.explode(paired_tiles).alias("partner"),
    )
    return pairs.filter("own != partner").selectExpr(
        "cell",
        "least(own, partner) AS tile",
        "greatest(own, partner) AS other_tile",
        "class_id",
        "label",
    )


def _search_tiles(
    keys: list[str], percent: int, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_keys(batches, keys):
        shingles, sizes = unpack_binary(table["shingles"], np.uint64)
        offsets = sizes_to_offsets(sizes)
        labels = table["label"].to_numpy()
        edges = []
        for start, count in zip(*runs(*(table[key].to_numpy() for key in keys))):
            tile_rows = slice(start, start + count)
            tile_shingles = shingles[offsets[start] : offsets[start + count]]
            edges.append(
                _search_tile(
                    tile_shingles,
                    sizes[tile_rows],
                    labels[tile_rows],
                    percent,
                    spanning,
                )
            )
        edges = np.sort(np.concatenate(edges), axis=1)
        yield pa.record_batch({"class_id": edges[:, 0], "other_id": edges[:, 1]})


def _search_tile(
    shingles: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    percent: int,
    spanning: bool,
):
    """Return the label pairs of matching sets.

    If `spanning` is true, pair each label only with the smallest label in its connected component.
    """
    # Use about one shingle per group, so that different shingles rarely produce equal counts.
    vectors = count_vectors(
        shingles, sizes, groups=max(16, len(shingles) // len(sizes))
    )
    tree = CountTree(vectors)
    sets = np.split(shingles, np.cumsum(sizes)[:-1])
    roots, edges = labels.copy(), []
    for i, vector in enumerate(vectors):
        if (roots[i:] == roots[i]).all():
            break
        candidates = tree.search(vector, percent)
        for j in candidates[(candidates > i) & (roots[candidates] != roots[i])]:
            if roots[j] != roots[i] and _are_similar(sets[i], sets[j], percent):
                edges.append((i, j))
                if spanning:
                    roots[roots == max(roots[i], roots[j])] = min(roots[i], roots[j])
    if spanning:
        return np.column_stack((labels, roots))[labels != roots]
    return labels[np.array(edges, np.int64).reshape(-1, 2)]


def _are_similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    overlap = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return 100 * overlap >= percent * (len(left) + len(right) - overlap)
