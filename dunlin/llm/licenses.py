"""Detect licence texts and notices by the Dice coefficient of their word bigrams, using only DataFrame operations.

A notice is a small part of its document, so matching is done per *passage*: any span of consecutive *fragments*, which
are split at line, sentence and clause boundaries. Two versions of a licence may differ in only one bigram out of forty,
so a match must also contain the template's required phrases (`marks`), such as its version number, word for word. The
following pruning rules eliminate nearly all comparisons without losing any matches:

- Dice is at most 2 * min(a, b) / (a + b) for sets of sizes a and b, so a passage is only compared with templates of
  similar size.
- A match shares most of a template's bigrams, so it must contain one of the template's longest bigrams (its `cues`).
- A passage's overlap with one template cannot exceed its overlap with the combined template vocabulary. The whole
  document's overlap with that vocabulary also bounds the size of its passages, to a few words around a one-line notice.
- A span whose first or last fragment adds no new bigram has the same score without that fragment, so only the shorter
  span is evaluated.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.documents import select_documents
from dunlin.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    CUE_MARKER_PATTERN,
    TEMPLATES,
)
from dunlin.llm.words import WHITESPACE_CHARS

# Maps spelling variants to their canonical form.
_SPELLINGS = {"licence": "license", "https": "http"}

# Matches up to the first line, sentence or clause boundary after a word. Blank lines and comment markers belong to the
# next fragment.
_FRAGMENT_PATTERN = r"(?s)\G[^\p{L}\p{N}]*+.+?(?:\n|[.!?,;:](?=\s)| (?=[-|(])|[–—]|\z)"


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each distinct `passage` per document that meets the threshold, with its best `license` and `dice` score.

    Matching ignores case, punctuation and line wrapping. Ties are broken by licence name.

    Args:
        docs: Documents to scan.
        templates: Pairs of licence name and template text, with any required phrases in double square brackets. The
            templates are broadcast.
        threshold: Minimum Dice coefficient for a match, in (0, 1].
    """
    return (
        _match_templates(docs, templates, threshold)
        .groupBy("doc_id", "passage")
        .agg(*_best_match_by(-F.col("dice")))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each document's best `license` and `dice` score, all `licenses` found, and its matched passage count.

    When overlapping passages share matched bigrams, only the one with the largest margin over the threshold, measured
    in bigrams, is kept. This counts each notice once and avoids reporting the first two clauses of BSD-3-Clause as
    BSD-2-Clause. Many licences begin with "All rights reserved", so that is only reported as a document's `license` if
    no other licence matches.

    Documents with no match, including null or empty ones, get a null licence and score and an empty list. Texts are
    scanned in full regardless of length, and ties are broken by licence name. Rows with the same id are reported as one
    document. Rows with a null id are dropped, other columns are ignored, and empty input produces empty output.
    """
    matches = _resolve_overlapping_matches(
        _match_templates(docs, templates, threshold)
    ).drop("passage")
    combined = matches.unionByName(
        select_documents(docs).select("doc_id"), allowMissingColumns=True
    )
    licenses = F.sort_array(F.collect_set("license")).alias("licenses")
    best_match = _best_match_by(F.col("license") == ALL_RIGHTS_RESERVED, -F.col("dice"))
    return combined.groupBy("doc_id").agg(
        *best_match, licenses, F.count("license").alias("n_passages")
    )


def _match_templates(
    docs: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Return every passage-template pair that meets the threshold, with its `margin` over the threshold in bigrams."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    templates_df = _build_templates_df(docs.sparkSession, templates, threshold)
    template_rows = templates_df.collect()
    cues = sorted({cue for template in template_rows for cue in template.cues})
    vocabulary = sorted(
        {bigram for template in template_rows for bigram in template.template_bigrams}
    )

    def count_in_vocab(bigrams: Column) -> Column:
        return F.size(
            F.array_distinct(F.filter(bigrams, lambda bigram: bigram.isin(vocabulary)))
        )

    def could_match(bigrams: Column) -> Column:
        overlap = count_in_vocab(bigrams)
        return _has_cue(bigrams, cues) & (
            F.try_divide(2 * overlap, F.size(bigrams) + overlap) >= threshold
        )

    size_limit = F.ceil(
        count_in_vocab(_extract_bigrams(_words(F.col("text"))))
        * (2 - threshold)
        / threshold
    )
    passages = _extract_candidate_passages(
        docs,
        cues,
        F.least(size_limit, F.lit(max((row.most for row in template_rows), default=0))),
    )
    size = F.size("bigrams")
    template_size = F.size("template_bigrams")
    by_size = F.broadcast(
        templates_df.drop("cues").withColumn("size_class", F.explode("size_classes"))
    )
    is_similar_size = (
        2 * F.least(size, template_size) / (size + template_size) >= threshold
    )
    has_phrases = F.forall("marks", lambda phrase: F.col("spelled").contains(phrase))
    passages = passages.filter(could_match(F.col("bigrams"))).withColumn(
        "spelled", _normalise_tokens(F.col("passage"))
    )
    candidates = passages.join(
        by_size,
        (_size_bucket(size) == F.col("size_class")) & is_similar_size & has_phrases,
    )
    shared = F.array_intersect("bigrams", "template_bigrams")
    dice = 2 * F.size(shared) / (size + template_size)
    scores = {
        "shared": shared,
        "dice": dice,
        "margin": (dice - threshold) * (size + template_size),
    }
    return candidates.withColumns(scores).filter(F.col("dice") >= threshold)


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Greedily select non-conflicting matches in descending order of margin, and return the distinct passages."""

    def add_if_no_conflict(acc: Column, match: Column) -> Column:
        def conflicts_with(other: Column) -> Column:
            overlaps = (other["first"] <= match["last"]) & (
                match["first"] <= other["last"]
            )
            return overlaps & F.arrays_overlap(other["shared"], match["shared"])

        return F.when(F.exists(acc, conflicts_with), acc).otherwise(
            F.concat(F.array(match), acc)
        )

    sort_key = F.struct(-F.col("margin"), -F.size("shared"))
    # Only equality checks remain, so collect hashes of the passages and bigrams instead of their text.
    hashed = map(
        F.expr,
        [
            "xxhash64(passage) AS passage",
            "transform(shared, bigram -> xxhash64(bigram)) AS shared",
        ],
    )
    ranked = F.sort_array(
        F.collect_list(F.struct(sort_key, "license", "first", "last", "dice", *hashed))
    )
    grouped = matches.groupBy("doc_id", "fingerprint").agg(ranked.alias("ranked"))
    selected = F.aggregate("ranked", F.slice("ranked", 1, 0), add_if_no_conflict)
    return (
        grouped.select("doc_id", F.inline(selected))
        .select("doc_id", "passage", "license", "dice")
        .distinct()
    )


def _best_match_by(*order_by: Column) -> list[Column]:
    """Build aggregates for the `license` and `dice` of the first match by `order_by`, breaking ties by licence name."""
    sort_key = F.when(F.col("dice").isNotNull(), F.struct(*order_by, "license"))
    return [F.min_by(name, sort_key).alias(name) for name in ("license", "dice")]


def _normalise_text(text: Column) -> Column:
    text = F.lower(text)
    for variant, canonical in _SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def _words(text: Column) -> Column:
    return F.regexp_extract_all(_normalise_text(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _normalise_tokens(text: Column) -> Column:
    """Normalise text to space-padded words and version numbers, so "v2.0" equals "v. 2" but not "v2.1"."""
    tokens = F.regexp_extract_all(
        _normalise_text(text), F.lit(r"\p{L}+|\p{N}+(?:\.\p{N}+)*"), 0
    )
    return F.replace(
        F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" ")),
        F.lit(".0 "),
        F.lit(" "),
    )


def _extract_bigrams(words: Column) -> Column:
    def pair_adjacent(words: Column) -> Column:
        count = F.greatest(F.size(words) - 1, F.lit(0))
        return F.zip_with(
            F.slice(words, 1, count),
            F.slice(words, 2, count),
            lambda a, b: F.concat(a, F.lit(" "), b),
        )

    return _bind_once(words, pair_adjacent)


def _has_cue(bigrams: Column, cues: list[str]) -> Column:
    return F.exists(bigrams, lambda bigram: bigram.isin(cues))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind `value` to a lambda variable so it is evaluated once, however often `func` references it."""
    return F.flatten(F.transform(F.array(value), func))


def _extract_candidate_passages(
    docs: DataFrame, cues: list[str], max_bigrams: Column
) -> DataFrame:
    """Return every passage with at most `max_bigrams` distinct `bigrams` that starts close enough to include a cue.

    Each passage covers fragments `first` through `last` of the text identified by `doc_id` and `fingerprint`.
    """
    docs_with_cues = select_documents(docs).filter(
        _has_cue(_extract_bigrams(_words(F.col("text"))), cues)
    )
    docs_with_cues = docs_with_cues.withColumns(
        {"fingerprint": F.xxhash64("text"), "most": max_bigrams}
    )
    spans = _bind_once(
        _split_into_fragments("text", cues),
        lambda fragments: _find_longest_spans(fragments, F.col("most")),
    )
    spans_df = docs_with_cues.select("doc_id", "fingerprint", F.inline(spans))
    span = F.col("stretch")

    def build_passage(count: Column) -> Column:
        passage = F.btrim(
            F.array_join(F.slice(span, 1, count)["text"], ""), F.lit(WHITESPACE_CHARS)
        )
        last = F.col("first") + count - 1
        bigrams = _span_bigrams(span, 1, count)
        return F.struct(
            last.alias("last"), passage.alias("passage"), bigrams.alias("bigrams")
        )

    def enumerate_passages(bigrams: Column) -> Column:
        # A passage must end in a fragment that contains the first occurrence of a bigram.
        def find_end_fragments(fragment_ids: Column) -> Column:
            positions = F.transform(
                F.array_distinct(bigrams),
                lambda bigram: F.array_position(bigrams, bigram),
            )
            return F.array_distinct(
                F.transform(
                    positions,
                    lambda position: F.get(fragment_ids, position.cast("int")),
                )
            )

        fragment_ids = F.transform(
            span,
            lambda fragment, index: F.array_repeat(
                index + 1, F.size(fragment["bigrams"])
            ),
        )
        return F.transform(
            _bind_once(F.flatten(fragment_ids), find_end_fragments), build_passage
        )

    passages = _bind_once(_drop_first(F.flatten(span["bigrams"])), enumerate_passages)
    return spans_df.select("doc_id", "fingerprint", "first", F.inline(passages))


def _split_into_fragments(text: str, cues: list[str]) -> Column:
    """Split a text column into fragments, each with its `text`, the `bigrams` that end in it and a `has_cue` flag.

    A fragment's first bigram crosses the boundary with the previous fragment.
    """

    def build_fragments(texts: Column) -> Column:
        def group_bigrams(words: Column) -> Column:
            def extract_fragment_bigrams(
                fragment_words: Column, index: Column
            ) -> Column:
                previous_word = F.coalesce(
                    F.try_element_at(F.get(words, index - 1), F.lit(-1)), F.lit("")
                )
                return _extract_bigrams(
                    F.concat(F.array(previous_word), fragment_words)
                )

            return F.transform(words, extract_fragment_bigrams)

        def to_struct(text: Column, bigrams: Column) -> Column:
            return F.struct(
                text.alias("text"),
                bigrams.alias("bigrams"),
                _has_cue(bigrams, cues).alias("has_cue"),
            )

        return F.zip_with(
            texts, _bind_once(F.transform(texts, _words), group_bigrams), to_struct
        )

    return _bind_once(
        F.regexp_extract_all(text, F.lit(_FRAGMENT_PATTERN), 0), build_fragments
    )


def _find_longest_spans(fragments: Column, max_bigrams: Column) -> Column:
    """Find the longest span (`stretch`) from each start position (`first`) with at most `max_bigrams` distinct bigrams.

    The first fragment must add a bigram that the rest of the span lacks. The length is found by exponential search
    followed by binary search. Spans without a cue are dropped.
    """

    def find_span_from(first: Column) -> Column:
        def fits(count: Column) -> Column:
            def is_valid_span(size: Column) -> Column:
                return (size <= max_bigrams) & (
                    (count == 1)
                    | (size > F.size(_span_bigrams(fragments, first + 1, count - 1)))
                )

            size = F.size(_span_bigrams(fragments, first, count))
            return (first + count - 1 <= F.size(fragments)) & F.exists(
                F.array(size), is_valid_span
            )

        def double_step(steps: Column, exponent: Column) -> Column:
            step = F.pow(2, exponent).cast("int")
            return F.when(
                (F.size(steps) == exponent) & fits(step), F.concat(F.array(step), steps)
            ).otherwise(steps)

        def has_cue(candidate: Column) -> Column:
            return F.array_contains(candidate["has_cue"], True)

        def binary_search_span(steps: Column) -> Column:
            count = F.aggregate(
                steps,
                F.lit(0),
                lambda n, step: F.when(fits(n + step), n + step).otherwise(n),
            )
            upper_bound_span = F.slice(
                fragments, first, F.pow(2, F.size(steps)).cast("int")
            )
            return F.when(has_cue(upper_bound_span), F.slice(fragments, first, count))

        exponents = F.sequence(F.lit(0), _size_bucket(F.size(fragments)))
        span = F.aggregate(
            exponents, F.array().cast("array<int>"), double_step, binary_search_span
        )
        candidates = F.array(F.struct(first.alias("first"), span.alias("stretch")))
        return F.filter(candidates, lambda candidate: has_cue(candidate["stretch"]))

    return F.flatten(F.transform(fragments, lambda _, index: find_span_from(index + 1)))


def _span_bigrams(fragments: Column, first: Column | int, count: Column) -> Column:
    return F.array_distinct(
        _drop_first(F.flatten(F.slice(fragments, first, count)["bigrams"]))
    )


def _drop_first(values: Column) -> Column:
    return _bind_once(values, lambda values: F.slice(values, 2, F.size(values)))


def _size_bucket(size: Column) -> Column:
    return F.floor(F.log2(F.greatest(size, F.lit(1))))


def _build_templates_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Build a DataFrame of each template's bigrams, compatible passage size buckets (`size_classes`) and `cues`.

    A matching passage must contain at least one of the template's cues.
    """
    pairs = F.from_json(F.lit(json.dumps(list(templates))), "array<array<string>>")
    df = spark.range(0, 1, numPartitions=1).select(F.explode(pairs).alias("pair"))
    name = F.col("pair")[0]
    bigrams = F.array_distinct(_extract_bigrams(_words(F.col("pair")[1])))
    required_phrases = F.transform(
        F.regexp_extract_all(F.col("pair")[1], F.lit(CUE_MARKER_PATTERN)),
        _normalise_tokens,
    )
    df = df.select(
        name.alias("license"),
        bigrams.alias("template_bigrams"),
        required_phrases.alias("marks"),
    )
    size = F.size("template_bigrams")
    ratio = threshold / (2 - threshold)
    # Lower bound on both a matching passage's bigram count and its overlap with the template.
    min_bigrams = F.greatest(F.floor(size * ratio), F.lit(1))
    max_bigrams = F.ceil(size / ratio)
    longest_first = F.array_sort(
        "template_bigrams", lambda a, b: F.length(b) - F.length(a)
    )
    return df.filter(size > 0).select(
        "*",
        max_bigrams.alias("most"),
        F.sequence(_size_bucket(min_bigrams), _size_bucket(max_bigrams)).alias(
            "size_classes"
        ),
        F.slice(longest_first, 1, (size - min_bigrams + 1).cast("int")).alias("cues"),
    )
