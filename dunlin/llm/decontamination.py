"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003), in pure Spark SQL.

Every n-gram of `gram` words is hashed, and the one with the minimum hash in each window of `window` words is selected
as a fingerprint. Selection depends only on the window's contents, so two texts that share `window` consecutive words
share a fingerprint, even though most n-grams are never looked up. Corpus fingerprints are joined with benchmark
fingerprints. Each hit is then expanded to its enclosing windows and verified word for word, and overlapping windows
are merged into spans. Hashes are only used for candidate generation, so collisions do not affect the result.

The corpus is scanned once and its text is not shuffled: a bounded-size key filter drops almost all fingerprints at the
scan, regardless of benchmark size. Hits are joined on window content rather than paired with every item that has the
fingerprint, so a phrase common to many documents and items costs no more than the overlaps that must be reported.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.llm.documents import select_documents, save, text_or_empty
from dunlin.llm.words import split_on_spaces, fold_ascii_case
from dunlin.operators.joins import lookup_join
from dunlin.operators.key_filter import KeyFilter

# Every non-alphanumeric ASCII character is a word delimiter.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class Winnowing:
    """Finds every sequence of `window` consecutive words that a document shares with a benchmark item.

    Non-empty items shorter than `window` match only where they occur in full. Matching ignores ASCII case and ASCII
    punctuation.

    Attributes:
        window: Minimum match length in words.
        gram: Words per fingerprint. Does not affect the result: smaller values give fewer fingerprints but more false
            positive candidates.
    """

    window: int = 10
    gram: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError("gram must lie between 1 and the window")

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Compute each document's overlap with a benchmark DataFrame of `item_id` and `text`.

        Returns `doc_id`, `n_words`, `n_hit` (the number of words covered by a matching window), `spans` (those words as
        0-based half-open position ranges), and the matching `item_ids` as sorted strings.

        Null text has no words in either input. Duplicate rows count once, distinct texts with the same `doc_id` get one
        row each, and documents with a null `doc_id` are dropped. Items with a null ID produce hits but are omitted from
        `item_ids`. An empty benchmark produces no hits, and an empty corpus produces no rows.
        """
        items = save(self._items(benchmark))
        # Safe to collect: there are at most `window` distinct lengths.
        lengths = sorted(
            length for (length,) in items.select("length").distinct().collect()
        )
        item_fingerprints = self._fingerprints(
            items.withColumnRenamed("length", "own"), lengths
        ).filter("length = own")
        benchmark_fingerprints = save(
            item_fingerprints.select("fingerprint").distinct()
        )
        scanned = save(self._scan(docs, lengths, KeyFilter.of(benchmark_fingerprints)))

        hits = lookup_join(
            scanned.filter("length > 0"),
            benchmark_fingerprints,
            ["fingerprint"],
            "left_semi",
        )
        matched_windows = lookup_join(
            self._extended(hits), save(self._item_windows(items)), ["content"], "inner"
        )
        doc_matches = matched_windows.groupBy(*_DOCUMENT_KEYS).agg(
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(sequence(start, start + length - 1))))) AS hit"
            ),
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
        unique_docs = (
            scanned.filter("length = 0")
            .select(*_DOCUMENT_KEYS, "n_words")
            .dropDuplicates(_DOCUMENT_KEYS)
        )
        annotated = unique_docs.join(doc_matches, _DOCUMENT_KEYS, "left").selectExpr(
            "doc_id",
            "n_words",
            "coalesce(hit, array()) AS hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
        return annotated.select(
            "doc_id",
            "n_words",
            F.expr("bigint(size(hit)) AS n_hit"),
            _positions_to_spans("hit"),
            "item_ids",
        )

    def decontaminate(
        self, docs: DataFrame, benchmark: DataFrame, tolerated_percent: int = 0
    ) -> DataFrame:
        """Drop all rows for each `doc_id` that has a text with more than `tolerated_percent` of its words matched."""
        contaminated = self.overlaps(docs, benchmark).filter(
            F.col("n_hit") * 100 > F.col("n_words") * tolerated_percent
        )
        return docs.join(contaminated.select("doc_id"), "doc_id", "left_anti").select(
            *docs.columns
        )

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Tokenize benchmark items, add their window `length`, and drop items with no words."""
        items = benchmark.select(F.col("item_id").cast("string"), _words())
        return items.withColumn(
            "length", F.least(F.size("words"), F.lit(self.window))
        ).filter("length > 0")

    def _item_windows(self, items: DataFrame) -> DataFrame:
        starts = items.withColumn(
            "start", F.explode(F.expr("sequence(0, size(words) - length)"))
        )
        return starts.select(
            self._content("words", F.col("start")), "item_id"
        ).distinct()

    def _fingerprints(self, texts: DataFrame, lengths: list[int]) -> DataFrame:
        """Emit one row per selected `fingerprint`, `place` and window length, plus a `length` 0 sentinel row per text."""
        gram_sizes = {length: min(length, self.gram) for length in lengths}
        hashed = texts.withColumns(
            {f"hashes_{gram}": _hash_ngrams(gram) for gram in gram_sizes.values()}
        )
        min_positions = (
            _window_min_positions(f"hashes_{gram}", length, length - gram + 1)
            for length, gram in gram_sizes.items()
        )
        positions = F.concat(
            F.expr("array(struct(0 AS length, 0 AS place))"), *min_positions
        )
        # A generator over a plain column supports codegen, so output rows share the words array instead of copying it.
        exploded = hashed.select(*texts.columns, positions.alias("picks")).select(
            *texts.columns, F.inline_outer("picks")
        )
        return exploded.withColumn(
            "fingerprint",
            F.xxhash64("length", *_extract_ngram("words", F.col("place"), self.gram)),
        )

    def _scan(
        self, docs: DataFrame, lengths: list[int], key_filter: KeyFilter
    ) -> DataFrame:
        """Return one row per document, plus one per fingerprint passing `key_filter`, with its context in `around`."""
        texts = select_documents(docs).select(
            "doc_id", F.xxhash64("text").alias("text_hash"), _words()
        )
        filtered = key_filter.passing(
            self._fingerprints(texts, lengths),
            "fingerprint",
            unless=F.expr("length = 0"),
        )
        context_words = (
            F.get("words", F.col("place") + offset)
            for offset in range(self.gram - self.window, self.window)
        )
        return filtered.select(
            *_DOCUMENT_KEYS,
            F.expr("bigint(size(words)) AS n_words"),
            "length",
            "place",
            "fingerprint",
            F.when(F.expr("length > 0"), F.array(*context_words)).alias("around"),
        )

    def _extended(self, hits: DataFrame) -> DataFrame:
        """Return the `start` and `content` of every full window that contains a hit."""
        exploded = hits.withColumn(
            "leftward",
            F.explode(F.expr(f"sequence(0, greatest(length - {self.gram}, 0))")),
        )
        full_windows = exploded.selectExpr("*", "place - leftward AS start").filter(
            "start BETWEEN 0 AND n_words - length"
        )
        content = self._content("around", self.window - self.gram - F.col("leftward"))
        return full_windows.select(*_DOCUMENT_KEYS, "start", "length", content)

    def _content(self, words_col: str, start: Column) -> Column:
        return F.concat_ws(" ", *_extract_ngram(words_col, start, self.window)).alias(
            "content"
        )


def _words() -> Column:
    return split_on_spaces(
        fold_ascii_case(text_or_empty(), SEPARATORS, " " * len(SEPARATORS))
    ).alias("words")


def _extract_ngram(words_col: str, start: Column, max_words: int) -> list[Column]:
    """Return `max_words` words from `start`, null past the row's `length`. Unlike `slice`, this never copies the text."""
    return [
        F.when(F.col("length") > offset, F.get(words_col, start + offset))
        for offset in range(max_words)
    ]


def _window_starts_sql(array_col: str, width: int) -> str:
    """Build a SQL expression for the start indices of all sliding windows of `width` elements in an array."""
    return f"if(size({array_col}) < {width}, array(), sequence(0, size({array_col}) - {width}))"


def _hash_ngrams(gram: int) -> Column:
    """Hash each n-gram, packing its position into the low bits so a minimum identifies it and ties go to the first."""
    words_sql = ", ".join(f"words[place + {offset}]" for offset in range(gram))
    return F.expr(
        f"transform({_window_starts_sql('words', gram)}, place -> xxhash64({words_sql}) & ~{_POSITION_MASK}L | place)"
    )


def _window_min_positions(hashes_col: str, length: int, width: int) -> Column:
    """Return the distinct positions of the minimum in each sliding window of `width` hashes, tagged with `length`."""
    window_sql = ", ".join(f"{hashes_col}[place + {offset}]" for offset in range(width))
    minima_sql = (
        f"transform({_window_starts_sql(hashes_col, width)}, place -> least({window_sql}))"
        if width > 1
        else hashes_col
    )
    position_sql = f"struct({length} AS length, int(hash & {_POSITION_MASK}) AS place)"
    return F.expr(f"transform(array_distinct({minima_sql}), hash -> {position_sql})")


def _positions_to_spans(positions_col: str) -> Column:
    """Collapse consecutive values in a sorted array into half-open (`start`, `end`) spans."""
    starts_sql = f"filter({positions_col}, (place, n) -> get({positions_col}, n - 1) IS DISTINCT FROM place - 1)"
    ends_sql = f"filter({positions_col}, (place, n) -> get({positions_col}, n + 1) IS DISTINCT FROM place + 1)"
    return F.expr(
        f"zip_with({starts_sql}, {ends_sql}, (first, last) -> struct(first AS start, last + 1 AS end)) AS spans"
    )
