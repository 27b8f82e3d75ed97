"""Generate candidate pairs within dense clusters of similar texts, such as filled-in forms.

Members of a cell (a group of bounded size) are compared using compact parity sketches. This filter
has no false negatives and few false positives, so candidates only slightly outnumber true matches.

A MinHash bucket that fits in one cell therefore loses no matches. Larger buckets are first sorted
by secondary signatures and split into cells, which finds most matches at a cost linear in bucket
size. Components that remain disconnected are then compared block by block to find the rest.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetrust.llm.frames import materialize_with_index, with_group_aggregates
from lanetrust.llm.minhash import compute_signatures
from lanetrust.llm.tokens import mix64, to_struct_array

CELL_MEMBERS = 2048
"""Bounds memory per cell, together with ``MAX_SKETCH_BITS``. Neither affects the final result."""
MAX_SKETCH_BITS = 1 << 16

_FURTHER_BINS = 256
_ORDER_BINS = 32


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap of uint64 words in which each shingle flips one bit.

    The bitmap has at least four bits per shingle, up to ``MAX_SKETCH_BITS``. Shared shingles flip
    the same bits, so the Hamming distance of two sketches is at most the size of the sets'
    symmetric difference (Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins",
    2017).
    """
    n_bits = min(max(1 << (4 * len(shingles)).bit_length(), 64), MAX_SKETCH_BITS)
    flip_counts = np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits)
    return np.packbits(flip_counts & 1).view(np.uint64)


def find_candidate_pairs(
    component_ids: np.ndarray,
    sizes: np.ndarray,
    sketches: list[np.ndarray],
    min_percent: int,
) -> np.ndarray:
    """Return unique index pairs of sets from different components that pass the sketch filter."""
    _, labels, component_sizes = np.unique(
        component_ids, return_inverse=True, return_counts=True
    )
    order = np.lexsort((labels, -component_sizes[labels]))
    component_starts = np.maximum.accumulate(
        np.where(np.diff(labels[order], prepend=-1), np.arange(len(order)), 0)
    )
    width = min(map(len, sketches))
    sizes = sizes[order]
    folded = np.stack(
        [np.bitwise_xor.reduce(sketches[i].reshape(-1, width)) for i in order]
    )
    pairs = [np.empty((0, 2), np.int64)]
    for index in np.flatnonzero(component_starts):
        preceding = slice(component_starts[index])
        distances = np.bitwise_count(folded[preceding] ^ folded[index]).sum(
            axis=1, dtype=np.int64
        )
        scaled_limits = (100 - min_percent) * (sizes[preceding] + sizes[index])
        candidates = np.flatnonzero((100 + min_percent) * distances <= scaled_limits)
        pairs.append(np.column_stack([candidates, np.full(len(candidates), index)]))
    return order[np.concatenate(pairs)]


def _map_shingle_sets(sketch_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = (scalar.values.to_numpy().view(np.uint64) for scalar in batch)
        return pa.array(
            [sketch_fn(shingles).tobytes() for shingles in shingle_sets], pa.binary()
        )

    return F.arrow_udf(sketch_batch, "binary").asNondeterministic()("shingles")


def _compute_secondary_signatures(shingles: np.ndarray) -> np.ndarray:
    return mix64(compute_signatures([mix64(shingles)], _FURTHER_BINS)).astype(np.uint8)


def split_large_buckets(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Split each large ``bucket`` into sub-buckets of at most ``CELL_MEMBERS`` rows."""
    signatures = shingle_sets.select(
        "doc_id", _map_shingle_sets(_compute_secondary_signatures).alias("further")
    )
    start = F.pmod("bucket", _FURTHER_BINS - _ORDER_BINS).cast("int") + 1
    keyed = members.join(signatures.hint("merge"), "doc_id")
    keyed = keyed.withColumn("further", F.substring("further", start, _ORDER_BINS))
    ranked, _ = materialize_with_index(keyed, "rank", "bucket", "further", "doc_id")
    with_offsets = with_group_aggregates(
        ranked, "bucket", F.min("rank").alias("first"), spread_by="doc_id"
    )
    cell_id = F.xxhash64("bucket", F.expr(f"(rank - first) DIV {CELL_MEMBERS}"))
    return with_offsets.withColumn("bucket", cell_id).select(members.columns)


def replicate_to_cells(members: DataFrame) -> DataFrame:
    """Replicate rows so that every cross-component pair within a ``bucket`` shares a cell.

    Each bucket is sorted by ``component_id`` and split into blocks of half the cell size. A row is
    paired only with blocks containing another component, which avoids comparing a component with
    itself, however large it is.
    """

    def with_rank_bounds(df: DataFrame, key: str) -> DataFrame:
        bounds = F.min("rank").alias(f"{key}_first"), F.max("rank").alias(f"{key}_last")
        return with_group_aggregates(df, key, *bounds, spread_by="doc_id")

    def block_index_sql(rank: str) -> str:
        return f"({rank} - bucket_first) DIV {CELL_MEMBERS // 2}"

    def block_range(first: str, last: str) -> Column:
        return F.expr(
            f"if({first} <= {last}, sequence({block_index_sql(first)}, {block_index_sql(last)}), array())"
        )

    ranked, _ = materialize_with_index(
        members, "rank", "bucket", "component_id", "doc_id"
    )
    keyed = ranked.withColumn("party", F.struct("bucket", "component_id"))
    keyed = with_rank_bounds(with_rank_bounds(keyed, "party"), "bucket")
    other_blocks = block_range("bucket_first", "party_first - 1"), block_range(
        "party_last + 1", "bucket_last"
    )
    replicated = keyed.withColumn("other", F.explode(F.array_union(*other_blocks)))
    cell_id = F.xxhash64(
        "bucket", F.sort_array(F.array(F.expr(block_index_sql("rank")), "other"))
    )
    return replicated.withColumn("bucket", cell_id).select(members.columns)


def find_cell_candidates(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Find cross-component candidate pairs within each cell.

    ``members`` must have ``doc_id``, ``component_id`` and a ``bucket`` that fits in one cell.
    """

    def find_batch_pairs(
        component_ids: pa.Array, sizes: pa.Array, sketches: pa.Array
    ) -> pa.Array:
        cell_pairs = []
        for *ids_and_sizes, serialized in zip(
            component_ids, sizes, sketches, strict=True
        ):
            bitmaps = [
                np.frombuffer(sketch, np.uint64) for sketch in serialized.as_py()
            ]
            arrays = (
                scalar.values.to_numpy(zero_copy_only=False) for scalar in ids_and_sizes
            )
            cell_pairs.append(
                find_candidate_pairs(*arrays, bitmaps, min_percent).astype(np.int32)
            )
        first, second = np.concatenate([np.empty((0, 2), np.int32), *cell_pairs]).T
        offsets = pa.array(np.cumsum([0, *map(len, cell_pairs)]), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, to_struct_array(first=first, second=second)
        )

    size = F.size("shingles").cast("long").alias("size")
    doc_sketches = shingle_sets.select(
        "doc_id", size, _map_shingle_sets(parity_sketch).alias("sketch")
    )
    pairs_udf = F.arrow_udf(
        find_batch_pairs, "array<struct<first: int, second: int>>"
    ).asNondeterministic()
    return (
        members.join(doc_sketches.hint("merge"), "doc_id")
        .groupBy("bucket")
        .agg(
            F.collect_list(F.struct("doc_id", "component_id", "size", "sketch")).alias(
                "cell"
            )
        )
        .withColumn("pairs", pairs_udf("cell.component_id", "cell.size", "cell.sketch"))
        .selectExpr(
            """inline(transform(pairs, pair -> struct(
            cell[pair.first].doc_id AS doc_id, cell[pair.first].component_id AS component_id,
            cell[pair.second].doc_id AS hub, cell[pair.second].component_id AS hub_component)))"""
        )
    )
