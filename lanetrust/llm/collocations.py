"""Find collocations: phrases whose parts are strongly associated at every split point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrust.llm.frames import skew_join
from lanetrust.llm.phrase_counts import PhraseCountConfig, count_phrases
from lanetrust.operators.ranking import top_n_per_group
from lanetrust.session import materialize, materialize_with_cleanup, union_all

UNDETERMINED = "und"
MAX_SCORE = 1_000_000

_PHRASE_COUNT_DECIMAL = "CAST(a AS DECIMAL(20,0))"
_MIN_SCORE_SPLIT = f"""array_min(transform(slice(heads, 1, size(heads) - 1), (l, cut) -> struct(
    {2 * MAX_SCORE} * {_PHRASE_COUNT_DECIMAL} DIV (CAST(l AS DECIMAL(20,0)) + tails[cut + 1]) AS score,
    cut AS cut, l AS l, tails[cut + 1] AS r)))"""


def _expand_phrases(pairs: DataFrame, subphrases: DataFrame) -> DataFrame:
    """Add each phrase's ``words`` and the counts of all its prefixes and suffixes.

    Skew joins are used because one word may start or end a large fraction of all phrases.
    """
    prefixes = subphrases.select("id", "lang", "words", "heads").hint("merge")
    suffixes = subphrases.select(
        "id", F.element_at("words", -1).alias("last"), "tails"
    ).hint("merge")
    with_prefixes = materialize(
        skew_join(pairs, prefixes, F.col("left"), spread_by=["id"])
    )
    return skew_join(with_prefixes, suffixes, F.col("right"), spread_by=["id"]).select(
        "id",
        "lang",
        F.col("n").alias("a"),
        F.array_append("words", F.col("last")).alias("words"),
        F.array_append("heads", F.col("n")).alias("heads"),
        F.array_prepend("tails", F.col("n")).alias("tails"),
    )


def _drop_subsumed_phrases(
    phrases: DataFrame, longer_phrases: DataFrame, percent: int
) -> DataFrame:
    """Drop phrases with at least ``percent`` of their occurrences inside a single longer phrase.

    Checking one-word extensions is sufficient, since adding words can never increase the count.
    """
    subphrases = longer_phrases.select(
        F.explode(F.array("left", "right")).alias("id"), "n"
    )
    max_counts = subphrases.groupBy("id").agg(
        F.max("n").cast("decimal(20,0)").alias("held")
    )
    joined = phrases.join(max_counts.hint("merge"), "id", "left")
    return joined.filter(
        f"held IS NULL OR 100 * held < {percent:d} * {_PHRASE_COUNT_DECIMAL}"
    ).drop("held")


def _score_collocations(
    docs: DataFrame, config: PhraseCountConfig, subsumed_percent: int
) -> DataFrame:
    totals, (unigrams, *ngram_levels) = count_phrases(docs, config)
    phrases = unigrams.selectExpr(
        "id",
        "lang",
        "n AS a",
        "array(word) AS words",
        "array(n) AS heads",
        "array(n) AS tails",
    )
    filtered_levels = []
    for longer_phrases in ngram_levels:
        filtered_levels.append(
            _drop_subsumed_phrases(phrases, longer_phrases, subsumed_percent)
        )
        phrases = materialize(_expand_phrases(longer_phrases, phrases))
    candidates = union_all([*filtered_levels[1:], phrases]).filter(F.size("words") > 1)
    scored = materialize(
        candidates.withColumn("weakest", F.expr(_MIN_SCORE_SPLIT)).select(
            "lang", F.array_join("words", " ").alias("phrase"), "a", "weakest.*"
        )
    )
    with_totals = skew_join(scored, totals, F.col("lang"), spread_by=["phrase"])
    return with_totals.select("lang", "phrase", "a", "l", "r", "n", "score")


def find_collocations(
    docs: DataFrame,
    config: PhraseCountConfig = PhraseCountConfig(),
    subsumed_percent: int = 80,
) -> DataFrame:
    """Return every frequent ``phrase`` of two or more words per ``lang``, with exact counts.

    ASCII letters are lowercased. Words are delimited by spaces and tabs, and phrases never span a
    line break or any of ``.,;:!?``. Overlapping occurrences are all counted.

    - ``a``: the phrase count; ``n``: the total word count for its language;
    - ``score``: the Dice coefficient 2a / (l + r) in millionths, rounded down, where ``l`` and
      ``r`` are the counts of the two parts at the lowest-scoring split (the earliest on ties).

    A phrase is dropped if a longer frequent phrase containing it accounts for at least
    ``subsumed_percent`` of its count. ``text`` is never truncated; null or empty text contributes
    no words. A null language becomes ``und``, and rows are not deduplicated. Empty input produces
    empty output. Other columns are not read.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
    texts = docs.select(lang.alias("lang"), F.col("text").alias("text"))
    return materialize_with_cleanup(
        lambda: _score_collocations(texts, config, subsumed_percent)
    )


def get_top_collocations(collocations: DataFrame, limit: int) -> DataFrame:
    """Return each language's top collocations by score, count and phrase, with 1-based ``rank``."""
    ranked = top_n_per_group(
        collocations, ["lang"], ["score DESC", "a DESC", "phrase"], limit
    )
    other_cols = [name for name in collocations.columns if name != "lang"]
    return ranked.select("lang", F.col("rank").cast("long"), *other_cols)
