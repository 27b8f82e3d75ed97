"""Shared DataFrame utilities: collision-free column names and skew-resistant joins."""

import pickle
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lanetrust.session import create_literal_df, materialize

BROADCAST_BYTES = 32 << 20
ROW_BYTES = 64
"""Estimated size of a row with a few numeric columns in a broadcast hash table."""
MAX_HOT_KEYS = 1 << 18
MIN_SLICE_ROWS = 256

_SALTS = 64
_ROW_BITS = 33
"""Number of low bits ``monotonically_increasing_id`` uses for the row index within a partition."""


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing columns of the same name."""
    struct_col = unique_column_name(rows, "fields")
    struct_df = rows.withColumn(struct_col, struct)
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


@dataclass(frozen=True)
class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, even where its class cannot be imported."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Executors do not need this library installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def id_size_bytes(column: Column) -> Column:
    """Estimate the size in bytes of an ID of any type from its string representation."""
    return F.coalesce(F.octet_length(column.cast("string")), F.lit(0))


def fits_broadcast(rows: DataFrame, payload_bytes: Column | int = 0) -> bool:
    """Check if ``rows`` can be broadcast. ``payload_bytes`` is a row's string and array size."""
    total_bytes = (
        rows.agg(F.sum(F.lit(ROW_BYTES).cast("long") + payload_bytes)).first()[0] or 0
    )
    return total_bytes <= BROADCAST_BYTES


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Column,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Null-safe join of ``key`` to the first column of ``lookup``, adding its other columns.

    Keys are counted first. Rows with a hot key are salted into buckets by the ``spread_by``
    columns, and the key's lookup rows are replicated to each bucket. Bucket size scales with the
    table, so at most ``MAX_HOT_KEYS`` keys need multiple buckets; only their hashes are broadcast.
    """
    lookup_key_col, hot_key_col, num_salts_col, left_salt_col, right_salt_col = (
        unique_column_name(rows, name)
        for name in ("listed", "hot_key", "slices", "slice", "served")
    )

    def hash_key(column: Column) -> Column:
        return F.xxhash64(column.cast("string"))

    key_counts_df = materialize(rows.groupBy(hash_key(key).alias(hot_key_col)).count())
    total_rows = key_counts_df.agg(F.sum("count")).first()[0] or 0
    required_salts = F.ceil(
        F.col("count") / max(total_rows / MAX_HOT_KEYS, MIN_SLICE_ROWS)
    )
    hot_keys_df = F.broadcast(
        key_counts_df.filter(required_salts > 1).select(
            hot_key_col, required_salts.alias(num_salts_col)
        )
    )

    def add_salt(df: DataFrame, join_key: Column, name: str, salt: Column) -> DataFrame:
        joined_df = df.join(
            hot_keys_df, hash_key(join_key) == F.col(hot_key_col), "left"
        )
        return joined_df.withColumn(name, salt).drop(hot_key_col, num_salts_col)

    num_salts = F.coalesce(num_salts_col, F.lit(1))
    lookup = lookup.toDF(lookup_key_col, *lookup.columns[1:])
    left_df = add_salt(
        rows, key, left_salt_col, F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    right_df = add_salt(
        lookup,
        F.col(lookup_key_col),
        right_salt_col,
        F.explode(F.sequence(F.lit(0), num_salts - 1)),
    )
    join_condition = key.eqNullSafe(F.col(lookup_key_col)) & (
        F.col(left_salt_col) == F.col(right_salt_col)
    )
    return left_df.join(right_df, join_condition, how).drop(
        lookup_key_col, left_salt_col, right_salt_col
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Column,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    payload_bytes: Column | int = 0,
) -> DataFrame:
    """Return the same rows as ``skew_join``, using a broadcast join if ``lookup`` is small enough.

    ``lookup`` should be cheap to scan, because its size is measured before the join.
    """
    if not fits_broadcast(lookup, payload_bytes):
        return skew_join(rows, lookup, key, how, spread_by=spread_by)
    lookup_key_col = unique_column_name(rows, "listed")
    broadcast_df = F.broadcast(lookup.toDF(lookup_key_col, *lookup.columns[1:]))
    return rows.join(broadcast_df, key.eqNullSafe(F.col(lookup_key_col)), how).drop(
        lookup_key_col
    )


def _filter_by_ids(docs: DataFrame, ids: DataFrame, listed: bool) -> DataFrame:
    """Filter by ID, packing integer IDs into 64-bit masks so that far more fit in a broadcast."""
    block_id, bit_index = F.col("doc_id"), F.lit(0)
    if all(
        isinstance(df.select(block_id).schema[0].dataType, IntegralType)
        for df in (docs, ids)
    ):
        block_id, bit_index = F.shiftright(block_id, 6), F.coalesce(
            F.pmod(block_id, 64).cast("int"), bit_index
        )
    mask_col = unique_column_name(docs, "mask")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    masks_df = materialize(
        ids.groupBy(block_id.alias("block")).agg(F.bit_or(bit).alias(mask_col))
    )
    spread_cols = [name for name in ("doc_id", "text") if name in docs.columns]
    key_bytes = id_size_bytes(F.col("block"))
    joined_df = join_lookup(
        docs, masks_df, block_id, "left", spread_by=spread_cols, payload_bytes=key_bytes
    )
    return joined_df.filter(F.getbit(mask_col, bit_index).eqNullSafe(1) == listed).drop(
        mask_col
    )


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, using null-safe equality."""
    return _filter_by_ids(docs, ids, listed=True)


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``, using null-safe equality."""
    return _filter_by_ids(docs, ids, listed=False)


def with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``salt`` column, hashed from ``spread_by``, to split each key's rows into buckets."""
    return rows.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(_SALTS)).cast("int")
    )


def collect_salt_mask() -> Column:
    """Aggregate a group's salt values into a bit mask named ``salts``."""
    return F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")


def replicate_per_salt(rows: DataFrame) -> DataFrame:
    """Replicate each row per ``salt`` in its mask: 64 copies for a hot key, one for a rare key."""
    all_salts = F.sequence(F.lit(0), F.lit(_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.getbit("salts", salt) == 1)
    return rows.withColumn("salt", F.explode(used_salts))


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    *agg_exprs: Column,
    spread_by: str,
    having: Column | bool = True,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but splitting skewed groups.

    Aggregates are combined map-side and joined back on the key and a salt derived from
    ``spread_by``. Groups that do not satisfy ``having`` are dropped.
    """
    salted_df = with_salt(rows, spread_by)
    aggregates_df = (
        salted_df.groupBy(key)
        .agg(*agg_exprs, collect_salt_mask())
        .filter(F.lit(having))
    )
    return salted_df.join(replicate_per_salt(aggregates_df), [key, "salt"]).drop(
        "salt", "salts"
    )


def materialize_with_index(
    rows: DataFrame, name: str, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Materialize rows with a zero-based index in sort order, and return them with the row count.

    Each task indexes its own range partition. Only the partition sizes are collected.
    """
    sorted_df = rows.orderBy(*order_by).withColumn(
        name, F.monotonically_increasing_id()
    )
    partition_col, offset_col = (
        unique_column_name(sorted_df, base_name) for base_name in ("part", "shift")
    )
    partitioned_df = materialize(sorted_df).withColumn(
        partition_col, F.shiftright(name, _ROW_BITS)
    )
    offsets, total_rows = [], 0
    for partition_id, row_count in sorted(
        partitioned_df.groupBy(partition_col).count().collect()
    ):
        offsets.append((partition_id, total_rows - (partition_id << _ROW_BITS)))
        total_rows += row_count
    offsets_df = F.broadcast(
        create_literal_df(
            rows.sparkSession, offsets, f"{partition_col} long, {offset_col} long"
        )
    )
    indexed_df = partitioned_df.join(offsets_df, partition_col).withColumn(
        name, F.col(name) + F.col(offset_col)
    )
    return indexed_df.drop(partition_col, offset_col), total_rows
