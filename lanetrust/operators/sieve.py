"""Bloom filter pre-filtering that excludes non-matching rows from a join's shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOOM_FILTER_WORDS = 1 << 20
"""Filter size in 64-bit words. Caps the broadcast size regardless of the number of keys."""


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, n_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate matches and definite non-matches without shuffling it.

    The Bloom filter is built on the columns of ``keys_df``. The first result contains every match
    plus some false positives, so it still needs an exact join. The second contains no matches.
    """
    hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
    dtypes = dict(df.dtypes)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {n}) & 63))" for n in (48, 54)
    )
    word_index = F.expr(f"pmod({hash_sql}, {n_words})")
    cast_keys_df = keys_df.selectExpr(
        *(f"try_cast({name} AS {dtypes[name]}) {name}" for name in keys_df.columns)
    )
    bloom_df = cast_keys_df.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({mask_sql}) AS _marks")
    )
    joined_df = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    may_match = F.expr(f"(_marks & ({mask_sql})) <=> ({mask_sql})")
    candidates_df = joined_df.filter(may_match)
    unmatched_df = joined_df.filter(~may_match)
    return candidates_df.select(df.columns), unmatched_df.select(df.columns)
