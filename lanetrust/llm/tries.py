"""Assign exact node IDs, without hashing, to a trie that is too large for one machine.

Words are range-partitioned at sampled pivots, and one task assigns the IDs within each range. Any
prefix shared by two ranges is also a prefix of the pivot between them. Pivot prefixes therefore get
IDs that every task can compute independently, and all other prefixes are local to one range.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanetrust.llm.frames import share

ROOT = 0
MAX_RANGES = 1 << 14
PIVOT_LENGTH = 64
"""Together with ``MAX_RANGES``, limits the data collected and broadcast. Neither affects results."""

_SAMPLES_PER_RANGE = 16
_RANGE_BITS = 48


def _sample_pivots(words: DataFrame, n_ranges: int) -> list[str]:
    """Return sorted pivots that split ``spelling`` into about ``n_ranges`` equal-sized ranges."""
    if n_ranges <= 1:
        return []
    candidates = words.selectExpr(
        f"left(spelling, {PIVOT_LENGTH})", "xxhash64(spelling) AS lot"
    )
    sample = candidates.orderBy("lot").take(
        _SAMPLES_PER_RANGE * min(n_ranges, MAX_RANGES)
    )
    return sorted(prefix for prefix, _ in sample)[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _get_pivot_node_id(pivots: Sequence[str], prefix: str) -> int | None:
    """Return a negative ID from the prefix length and first matching pivot, or None if no match."""
    pivot_index = bisect_left(pivots, prefix)
    if pivot_index < len(pivots) and pivots[pivot_index].startswith(prefix):
        return -(pivot_index * PIVOT_LENGTH + len(prefix))
    return None


def _iter_shared_paths(
    words: list[str], pivots: list[str], first_id: int
) -> Iterator[list[int]]:
    """Yield the potentially shared node IDs, from the root down, of each word in a sorted range."""
    lcp_lengths = [0, *(len(commonprefix(pair)) for pair in pairwise(words)), 0]
    path, next_id = [ROOT], first_id
    for word, (previous_lcp, next_lcp) in zip(
        words, pairwise(lcp_lengths), strict=True
    ):
        path = path[: previous_lcp + 1]
        while len(path) <= len(word) and (
            node_id := _get_pivot_node_id(pivots, word[: len(path)])
        ):
            path.append(node_id)
        n_new_nodes = max(next_lcp + 1 - len(path), 0)
        path.extend(range(next_id, next_id + n_new_nodes))
        next_id += n_new_nodes
        yield path


def with_trie_paths(
    words: DataFrame, trie_key: Column, output_col: str, n_ranges: int
) -> DataFrame:
    """Add each key's path through the trie of all keys. Keys must be distinct and non-null.

    Element d of the ``output_col`` array is the node ID of the first d code points; equal IDs mean
    equal prefixes. A path may be truncated once no other word shares it, so a long word costs no
    more than its shared prefix. ``place`` is a unique ID that increases with the keys in code point
    order.
    """
    keyed_words = words.withColumn("spelling", trie_key)
    pivots = share(words.sparkSession, _sample_pivots(keyed_words, n_ranges))

    def get_range_ids(keys: pa.Array) -> pa.Array:
        range_ids = (bisect_right(pivots.value, key) for key in keys.to_pylist())
        return pa.array(range_ids, pa.int64())

    def assign_node_ids(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("spelling")
        first_id = (rows["range"][0].as_py() << _RANGE_BITS) + 1
        paths = _iter_shared_paths(rows["spelling"].to_pylist(), pivots.value, first_id)
        return (
            rows.drop_columns(["spelling", "range"])
            .append_column(output_col, pa.array(paths, pa.list_(pa.int64())))
            .append_column(
                "place", pa.array(range(first_id, first_id + len(rows)), pa.int64())
            )
        )

    schema = StructType(
        [*words.schema, *StructType.fromDDL(f"{output_col} array<long>, place long")]
    )
    with_range_ids = keyed_words.withColumn(
        "range", F.arrow_udf(get_range_ids, "long")("spelling")
    )
    return with_range_ids.groupBy("range").applyInArrow(assign_node_ids, schema)
