"""Top collocations per language, using best-first branch and bound over the phrase prefix tree.

In a language with `n` words, a phrase that occurs `a` times scores the minimum of `1000 * a * n / (l * r)` over all its
split points, where `l` and `r` are the prefix and suffix counts. The suffix occurs at least `a` times, so no extension
of a prefix with count `l` can score above `1000 * n / l`. The first word has the highest count of any prefix, so it
gives the tightest upper bound, which applies to its entire branch.

The frontier starts with all frequent words and is expanded in waves, highest bound first:

1. Extend the wave's branches by one word, then extend those that are still frequent to their full length.
2. Score the phrases using the counts known so far, which gives an upper bound. For phrases that could still rank in
   the top k, count the missing suffixes and compute the exact score.
3. Once a language has k surviving phrases, use the k-th score as its threshold and prune branches whose bound is below
   it. Branches that could tie are kept. The search ends when the frontier is empty.

Top phrases mostly start with rare words, so the common words that dominate a large corpus are never expanded. The
frontier, scores and thresholds are DataFrames, and counting is delegated to `phrase_counts`. Only bounded-size filters
and size-checked lookup tables are broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.numbers import WIDE_INTEGER
from dunlin.llm.documents import save
from dunlin.llm.phrase_counts import PhraseFilter, TokenizedCorpus
from dunlin.operators.joins import lookup_join
from dunlin.operators.ranking import top_rows
from dunlin.operators.sizing import shuffle_partitions

SCORE_UNIT = 1000
# Many branches yield no phrase, so the first wave needs this many per rank above the threshold to set a useful one.
BRANCHES_PER_RESULT = 8

_PHRASE_KEYS = ["lang", "phrase"]
_RESULT_SCHEMA = (
    "lang string, rank long, phrase string, a long, l long, r long, n long, score long"
)


@dataclass(frozen=True)
class Collocations:
    """Result of a collocation search.

    Attributes:
        phrases: `lang`, 1-based `rank`, `phrase`, its count `a`, the prefix and suffix counts `l` and `r` at its
            lowest-scoring split, the language's word count `n`, and `score`.
        expanded: Number of branches expanded in each wave.
    """

    phrases: DataFrame
    expanded: list[int]


@dataclass(frozen=True)
class PhraseMiner:
    """Finds the `top` phrases per language, with the same result as an exhaustive search.

    Attributes:
        min_count: Minimum number of occurrences of a phrase, including overlapping ones.
        max_words: Maximum phrase length in words. The minimum is two.
        wave_shares: Cumulative fractions of a language's text, rarest words first, at which the frontier is pruned.
            They do not affect the result. Each wave scans the tokenized corpus three or four times.
    """

    min_count: int = 100
    max_words: int = 5
    top: int = 2000
    wave_shares: tuple[float, ...] = (0.05, 0.4)

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1 or self.top < 1:
            raise ValueError(
                "max_words must be 2 or more, and min_count and top 1 or more"
            )

    def mine(self, docs: DataFrame) -> Collocations:
        """Mine collocations from `text` for each `lang`, ignoring ASCII case.

        A phrase that only occurs inside one longer phrase is dropped in favour of that phrase. Ties between splits go
        to the first split, and ties in score are broken by count, then by phrase byte order. Null text has no words, a
        null `lang` becomes `und`, and duplicate rows are all counted. No ID column is required. The result is empty
        if there are no frequent phrases, including for empty input.
        """
        top_phrases = docs.sparkSession.createDataFrame([], _RESULT_SCHEMA).limit(0)
        expanded = []
        with TokenizedCorpus.of(docs) as corpus:
            words = save(self._frequent_words(corpus.word_counts()))
            frontier, counts = words, words.select(*_PHRASE_KEYS, "a")
            while (
                next_wave := frontier.groupBy("wave")
                .agg(F.count("*"), F.sum("a"))
                .orderBy("wave")
                .first()
            ):
                wave, num_branches, num_occurrences = next_wave
                candidates = self._grow(
                    corpus, frontier.filter(F.col("wave") == wave), num_occurrences
                )
                counts = counts.union(candidates.select(*counts.columns))
                scored = self._score(
                    candidates.filter("survives"), counts, top_phrases, corpus
                )
                top_phrases = save(
                    self._leading(scored.unionByName(top_phrases.drop("rank")))
                )
                frontier = self._reaching_bar(
                    words.filter(F.col("wave") > wave), top_phrases
                )
                expanded.append(num_branches)
        return Collocations(top_phrases, expanded)

    def _frequent_words(self, word_counts: DataFrame) -> DataFrame:
        """Build the initial frontier: each word's count `a`, language total `n`, upper bound `score`, and `wave`."""
        # Collapse each language's rare words into one null-phrase row so they still count towards its total.
        phrase_if_frequent = F.when(
            F.col("count") >= self.min_count, F.col("phrase")
        ).alias("phrase")
        words = save(
            word_counts.groupBy("lang", phrase_if_frequent).agg(
                F.sum("count").alias("a")
            )
        )

        # A language with n words has at most sqrt(2n) distinct counts, so these window partitions stay small.
        by_count = words.groupBy("lang", "a").agg(
            F.sum("a").alias("text"), F.count("phrase").alias("branches")
        )
        lang_window = Window.partitionBy("lang")
        branches = F.col("branches")
        rarer_window = lang_window.orderBy("a").rowsBetween(
            Window.unboundedPreceding, -1
        )
        total = F.sum("text").over(lang_window)
        rarer_total = F.zeroifnull(F.sum(branches * F.col("a")).over(rarer_window))
        wave = sum(
            (
                (rarer_total >= total * fraction).cast("int")
                for fraction in self.wave_shares
            ),
            F.lit(0),
        )
        wave = F.when(
            F.sum(branches).over(rarer_window) >= BRANCHES_PER_RESULT * (self.top - 1),
            wave,
        ).otherwise(0)
        waves = by_count.select("lang", "a", total.alias("n"), wave.alias("wave"))
        frontier = lookup_join(
            words.filter("phrase IS NOT NULL"), waves, ["lang", "a"], "inner"
        )
        return frontier.withColumn("score", _score(left="a", right="a"))

    def _grow(
        self, corpus: TokenizedCorpus, roots: DataFrame, num_occurrences: int
    ) -> DataFrame:
        """Return all frequent phrases that start with a root word, with `a`, `n` and a `survives` flag.

        A longer phrase with the same count exists if and only if the phrase is always preceded by the same word or
        always followed by the same word, so `survives` can be computed without visiting other branches.
        """
        phrase_filter = PhraseFilter.of(roots)
        for sizes in filter(None, (range(2, 3), range(3, self.max_words + 1))):
            phrase_filter |= corpus.frequent_extensions(
                phrase_filter, sizes, self.min_count, num_occurrences
            )
        phrases = corpus.count(phrase_filter, self.max_words).filter(
            F.col("a") >= self.min_count
        )
        survives = (F.col("size") == self.max_words) | ~F.col("is_embedded")
        with_roots = phrases.withColumns(
            {"root": F.substring_index("phrase", " ", 1), "survives": survives}
        )
        matched = lookup_join(
            with_roots,
            roots.selectExpr("lang", "phrase AS root", "n"),
            ["lang", "root"],
            "inner",
        )
        return save(matched.drop("root", "is_embedded"))

    def _score(
        self,
        phrases: DataFrame,
        counts: DataFrame,
        top_phrases: DataFrame,
        corpus: TokenizedCorpus,
    ) -> DataFrame:
        """Compute exact scores for phrases whose upper bound meets their language's threshold."""
        splits = phrases.withColumn(
            "cut", F.expr("explode(sequence(1, size - 1))")
        ).selectExpr(
            *_PHRASE_KEYS,
            "a",
            "n",
            "cut",
            "substring_index(phrase, ' ', cut) AS head",
            "substring_index(phrase, ' ', cut - size) AS rest",
        )
        splits = _with_count(
            _with_count(splits, "head", counts, "l"), "rest", counts, "r"
        )
        upper_bound = F.min(_score(left="l", right="coalesce(r, a)")).over(
            Window.partitionBy(*_PHRASE_KEYS)
        )
        splits = save(
            self._reaching_bar(splits.withColumn("score", upper_bound), top_phrases)
        )

        if missing_suffixes := PhraseFilter.of(
            splits.filter("r IS NULL").selectExpr("lang", "rest AS phrase")
        ):
            suffix_counts = save(
                corpus.count(missing_suffixes, self.max_words - 1).select(
                    *counts.columns
                )
            )
            splits = _with_count(splits, "rest", suffix_counts, "counted").withColumn(
                "r", F.coalesce("r", "counted")
            )
        min_split = F.min(
            F.struct(_score(left="l", right="r").alias("score"), "cut", "l", "r")
        ).alias("weakest")
        return (
            splits.groupBy(*_PHRASE_KEYS, "a", "n")
            .agg(min_split)
            .select(*_PHRASE_KEYS, "a", "n", "weakest.*")
            .drop("cut")
        )

    def _reaching_bar(self, df: DataFrame, top_phrases: DataFrame) -> DataFrame:
        """Drop rows whose `score` is below their language's threshold. Languages without one yet are not pruned."""
        thresholds = top_phrases.filter(F.col("rank") == self.top).selectExpr(
            "lang", "score AS bar"
        )
        return lookup_join(df, thresholds, ["lang"], "left_anti", F.expr("score < bar"))

    def _leading(self, scored: DataFrame) -> DataFrame:
        """Return the top phrases per language, ranking within salted buckets first so no task sorts a whole language."""
        order = [F.desc("score"), F.desc("a"), "phrase"]
        salt = F.pmod(
            F.xxhash64("phrase"), F.lit(shuffle_partitions(scored.sparkSession))
        )
        top_per_bucket = top_rows(
            scored.withColumn("lot", salt), ["lang", "lot"], order, self.top, "rank"
        ).drop("rank")
        ranked = top_rows(top_per_bucket, ["lang"], order, self.top, "rank")
        return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _score(left: str, right: str) -> Column:
    """Return the score of a split, rounded down. Intermediate products can exceed 64 bits."""
    return F.expr(
        f"CAST(a AS {WIDE_INTEGER}) * n * {SCORE_UNIT} div (CAST({left} AS {WIDE_INTEGER}) * {right})"
    )


def _with_count(
    splits: DataFrame, phrase_col: str, counts: DataFrame, count_col: str
) -> DataFrame:
    return lookup_join(
        splits, counts.toDF("lang", phrase_col, count_col), ["lang", phrase_col]
    )
