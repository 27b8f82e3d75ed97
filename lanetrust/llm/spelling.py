"""Group spelling variants by mapping rare words to a frequent word at edit distance 1.

A trie of the words assigns IDs to prefixes, and a trie of the reversed words does so for suffixes.
Each deletion or insertion position in a word then yields a (prefix ID, suffix ID) key. Two words
are one edit apart if and only if they share a key, so no string comparison or candidate
verification is needed. A key has at most one word per letter of the alphabet plus one with an empty
gap, so there are no hot keys, and its words are counted and ranked without a self-join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanetrust.llm.tries import with_trie_paths
from lanetrust.session import materialize, materialize_with_cleanup, union_all

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


@dataclass(frozen=True)
class SpellingConfig:
    min_length: int = 5
    """Minimum word length in code points. Shorter words are often one edit apart by chance."""
    min_count: int = 3
    min_ratio: int = 2
    """Minimum frequency ratio of a preferred form to its variant."""
    range_words: int = 100_000
    """Approximate number of words per trie range partition. Does not affect results."""

    def __post_init__(self) -> None:
        if self.min_ratio <= 1 or self.min_count < 1:
            raise ValueError("a form must be more frequent than its variants")


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Explode each full ``text`` into one row per ``word`` occurrence, lowercasing ASCII letters.

    Null or empty text yields no rows, and duplicate rows are not deduplicated. Other columns pass
    through, including nulls; an existing ``word`` column is overwritten.
    """
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(pattern), 0)
    return docs.withColumn("word", F.explode(words)).drop("text")


def _build_vocabulary(occurrences: DataFrame, config: SpellingConfig) -> DataFrame:
    """Return each ``word`` with its count ``n``, both trie paths, and its sort key ``place``."""
    eligible = occurrences.filter(F.length("word") >= config.min_length)
    word_counts = eligible.groupBy("word").agg(F.count("*").alias("n"))
    words = materialize(word_counts.filter(F.col("n") >= config.min_count))
    n_ranges = -(-words.count() // config.range_words)
    with_suffixes = with_trie_paths(
        words, F.reverse("word"), "suffixes", n_ranges
    ).drop("place")
    return with_trie_paths(
        materialize(with_suffixes), F.col("word"), "prefixes", n_ranges
    )


def _build_node_pairs(words: DataFrame) -> DataFrame:
    """Return the ``prefix`` and ``suffix`` node IDs around each ``gap`` of zero or one code points.

    A pair can match another word only if both nodes are shared. Deleting any letter in a run of
    identical letters yields the same word, so ``leads`` flags only the first in the run.
    """
    gap_char, previous_char = (
        F.get("letters", F.col("before") - offset) for offset in (0, 1)
    )
    suffix_length = F.size("letters") - F.col("before") - F.col("gap")
    return (
        words.withColumn("letters", F.split("word", ""))
        .select("*", F.posexplode("prefixes").alias("before", "prefix"))
        .withColumn("gap", F.explode(F.lit([0, 1])))
        .withColumn("suffix", F.get("suffixes", suffix_length))
        .filter(F.col("suffix").isNotNull())
        .withColumn("leads", (F.col("gap") == 1) & ~gap_char.eqNullSafe(previous_char))
        .select("prefix", "suffix", "gap", "leads", "place", "n")
    )


def _aggregate_neighbours(words: DataFrame) -> DataFrame:
    """Count the neighbours of each ``place`` that has any, and find the most frequent one."""
    ordered_window = Window.partitionBy("prefix", "suffix").orderBy(
        F.desc("n"), "place"
    )
    pair_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_substitutions = F.sum("gap").over(pair_window) - 1
    n_deletions = F.when(
        F.col("leads"), F.count_if(F.col("gap") == 0).over(pair_window)
    ).otherwise(0)
    n_insertions = F.count_if("leads").over(pair_window)
    is_top_ranked = F.col("place") == F.first("place").over(pair_window)

    def get_top_neighbour_value(col_name: str) -> Column:
        return F.when(
            is_top_ranked, F.nth_value(col_name, 2).over(pair_window)
        ).otherwise(F.first(col_name).over(pair_window))

    pair_stats = _build_node_pairs(words).select(
        "place",
        F.when(F.col("gap") == 1, n_substitutions + n_deletions)
        .otherwise(n_insertions)
        .alias("n_near"),
        get_top_neighbour_value("n").alias("best_n"),
        get_top_neighbour_value("place").alias("best"),
    )
    return (
        pair_stats.filter(F.col("best").isNotNull())
        .groupBy("place")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.max("best_n").alias("best_n"),
            F.min(F.struct(-F.col("best_n"), "best"))["best"].alias("best"),
        )
    )


def _iter_variant_levels(words: DataFrame, has_form: Column) -> Iterator[DataFrame]:
    """Yield the roots, then each level of variants breadth-first with ``form`` and ``root``.

    Counts decrease geometrically with depth, so there are few levels. One root may cover a large
    share of all words, but the join key is the form, whose neighbour count bounds the skew.
    """
    base_cols = ("place", "word", "n", "n_near")
    variants = words.filter(has_form)
    level = words.filter(~has_form).selectExpr(*base_cols, "word AS root")
    yield level
    while True:
        parents = level.selectExpr(
            "place AS best", "word AS form", "n AS form_n", "root"
        )
        children = variants.join(parents.hint("merge"), "best").select(
            *base_cols, *parents.columns[1:]
        )
        yield (level := materialize(children))
        if level.isEmpty():
            return


def _resolve_variants(occurrences: DataFrame, config: SpellingConfig) -> DataFrame:
    words = materialize_with_cleanup(lambda: _build_vocabulary(occurrences, config))
    neighbour_stats = _aggregate_neighbours(words).hint("merge")
    word_stats = words.select("place", "word", "n").join(
        neighbour_stats, "place", "left"
    )
    has_form = F.col("best_n") >= config.min_ratio * F.col("n")
    levels = _iter_variant_levels(
        materialize(word_stats.fillna(0, ["n_near", "best_n"])), has_form
    )
    return union_all(levels).select("word", "form", "root", "n", "n_near", "form_n")


def group_variants(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Map each distinct ``word`` to its canonical spelling, given one row per occurrence.

    Words that are too short or too rare are excluded. Two words are neighbours if they differ by
    the insertion, deletion or substitution of one code point.

    - ``n``, ``n_near``: the word's occurrence count and neighbour count;
    - ``form``, ``form_n``: the most frequent neighbour and its count, if that count is at least
      ``min_ratio`` times ``n``; otherwise null. Ties are broken by ascending code point order;
    - ``root``: the end of the chain of forms, or the word itself if it has no form.

    There is no maximum word length. Null words are ignored, and duplicate rows count as additional
    occurrences. Empty input yields empty output. Only the ``word`` column is read.
    """
    return materialize_with_cleanup(
        lambda: _resolve_variants(occurrences.select("word"), config)
    )
