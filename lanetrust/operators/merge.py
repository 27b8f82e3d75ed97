"""Key-based upserts and insert-only merges."""

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetrust.session import union_all

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


class MergeRule(Enum):
    """How to resolve a column when a key exists in both the target and the updates."""

    OVERWRITE = "overwrite"
    KEEP = "keep"
    NEW_IF_NOT_NULL = "new_if_not_null"
    FILL_IF_NULL = "fill_if_null"

    def apply(self, existing: Column, update: Column) -> Column:
        match self:
            case MergeRule.OVERWRITE:
                return update
            case MergeRule.KEEP:
                return existing
            case MergeRule.NEW_IF_NOT_NULL:
                return F.coalesce(update, existing)
            case MergeRule.FILL_IF_NULL:
                return F.coalesce(existing, update)


def merge(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    rules: Mapping[str, MergeRule] | None = None,
    default: MergeRule = MergeRule.OVERWRITE,
) -> DataFrame:
    """Upsert ``updates`` into ``target``, recording each row's change type in ``change``.

    Keys must be unique and non-null on both sides. Columns absent from ``updates`` are preserved.
    """
    rules = rules or {}
    if unknown_cols := set(rules) - set(target.columns):
        raise ValueError(f"rules for unknown columns: {sorted(unknown_cols)}")
    update_cols = [
        name for name in target.columns if name in updates.columns and name not in key
    ]
    source = updates.select(
        *key,
        *(F.col(name).alias(f"_new_{name}") for name in update_cols),
        F.lit(True).alias("_new"),
    )
    is_insert = F.col("_stored").isNull()
    is_target_only = F.col("_new").isNull()

    def merge_column(name: str) -> Column:
        old, new = F.col(name), F.col(f"_new_{name}")
        matched = rules.get(name, default).apply(old, new)
        return (
            F.when(is_insert, new)
            .when(is_target_only, old)
            .otherwise(matched)
            .alias(name)
        )

    change_type = (
        F.when(is_insert, INSERTED).when(is_target_only, KEPT).otherwise(UPDATED)
    )
    return (
        target.withColumn("_stored", F.lit(True))
        .join(source, list(key), "full")
        .select(
            *(
                merge_column(name) if name in update_cols else name
                for name in target.columns
            ),
            change_type.alias("change"),
        )
    )


def insert_missing(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert ``source`` rows whose key is not in ``target``, adding ``change`` as in ``merge``."""
    inserts = source.join(target, list(key), "left_anti")
    dfs = [
        target.withColumn("change", F.lit(KEPT)),
        inserts.withColumn("change", F.lit(INSERTED)),
    ]
    return union_all(dfs).select(*target.columns, "change")
