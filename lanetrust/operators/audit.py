"""Count constraint violations, since Parquet does not enforce relational constraints."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrust.functions import calendar
from lanetrust.months import first_day
from lanetrust.operators.sieve import split_by_bloom_filter
from lanetrust.session import create_literal_df, union_all
from lanetrust.tables import Table

_HOUR_MICROS = 3_600_000_000


@dataclass(frozen=True)
class ForeignKey:
    """Columns whose values must exist in a parent table, possibly under different column names."""

    columns: Sequence[str]
    parent: Table
    parent_columns: Sequence[str] = ()
    rule: str = "foreign_key"
    """A row that violates several foreign keys with the same rule name is counted once."""


@dataclass(frozen=True)
class Constraints:
    """Constraints for one table. Nulls violate only ``not_null`` and ``primary_key``."""

    not_null: Sequence[str] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    """Maps each rule name to the SQL condition that rows must satisfy."""
    unique: Sequence[str] = ()
    foreign_keys: Sequence[ForeignKey] = ()
    primary_key: Sequence[str] = ()
    applies_to: str = "TRUE"
    """SQL predicate selecting the rows to validate."""


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def _find_timestamp_column(df: DataFrame, key: Sequence[str]) -> str | None:
    """Return the first timestamp column of a composite key, or None."""
    types = dict(df.dtypes)
    return next(
        (name for name in key if len(key) > 1 and types[name] == "timestamp"), None
    )


def _with_hour_bitmask(df: DataFrame, ts_col: str) -> DataFrame:
    """Replace ``ts_col`` with its 64-hour bucket and encode the hour as a bit in ``_hour``.

    The bucket retains any sub-hour offset, so distinct timestamps never collide.
    """
    micros = f"unix_micros({ts_col})"
    hour = f"(pmod({micros}, {64 * _HOUR_MICROS}) DIV {_HOUR_MICROS})"
    exprs = {
        "_hour": f"shiftleft(1L, int({hour}))",
        ts_col: f"{micros} - {hour} * {_HOUR_MICROS}",
    }
    return df.withColumns({name: F.expr(sql) for name, sql in exprs.items()})


def _find_hourly_orphans(df: DataFrame, fk: ForeignKey, parent: DataFrame) -> DataFrame:
    """Count orphans against an hourly parent, shuffling rows only for buckets with missing hours."""
    columns = list(fk.columns)
    ts_col = _find_timestamp_column(df, fk.columns)
    child_keys = _with_hour_bitmask(
        df.select(columns).filter(_all_not_null_sql(columns)), ts_col
    )
    parent_keys = _with_hour_bitmask(
        parent.select(*(fk.parent_columns or columns)).toDF(*columns), ts_col
    )
    child_masks, parent_masks = (
        side.groupBy(columns).agg(F.bit_or("_hour").alias(name))
        for side, name in ((child_keys, "_wanted"), (parent_keys, "_found"))
    )
    gaps = (
        child_masks.join(parent_masks.hint("merge"), columns, "left")
        .selectExpr(*columns, "_wanted & ~coalesce(_found, 0L) AS _absent")
        .filter("_absent != 0")
    )
    candidates, _ = split_by_bloom_filter(child_keys, gaps.select(columns))
    orphans = candidates.join(gaps.hint("merge"), columns).filter(
        "(_hour & _absent) != 0"
    )
    counts = [
        df.selectExpr("count(*) AS n_rows"),
        orphans.selectExpr("count(*) AS violations"),
    ]
    return union_all(counts).select(
        F.sum("n_rows").alias("n_rows"),
        F.lit(fk.rule).alias("rule"),
        F.sum("violations").alias("violations"),
    )


def _count_table_violations(
    df: DataFrame, rules: Constraints, read: Callable[[Table], DataFrame]
) -> DataFrame:
    """Count violations per rule, in one scan if the table's only key covers all its foreign keys.

    Rows are pre-aggregated by key before any join, so a hot key is joined once. Each key's hours
    are combined map-side into a bitmask, so one shuffled row represents up to 64 hours. Foreign
    keys that include the timestamp therefore need a separate scan.
    """
    key = rules.primary_key or rules.unique
    ts_col = _find_timestamp_column(df, key)
    uncovered_rules = {
        fk.rule for fk in rules.foreign_keys if {*fk.columns} - ({*key} - {ts_col})
    }
    uncovered_fks = [
        fk for fk in rules.foreign_keys if key and fk.rule in uncovered_rules
    ]
    secondary_key = rules.unique if rules.primary_key else ()
    if uncovered_fks or secondary_key:
        covered_fks = [fk for fk in rules.foreign_keys if fk not in uncovered_fks]
        main_rules = replace(
            rules,
            foreign_keys=covered_fks,
            unique=() if secondary_key else rules.unique,
        )
        results = [_count_table_violations(df, main_rules, read)]
        fk_rule_names = [fk.rule for fk in uncovered_fks]
        for standalone_fk in [
            fk for fk in uncovered_fks if fk_rule_names.count(fk.rule) == 1
        ]:
            if standalone_fk.parent.sliced_by and _find_timestamp_column(
                df, standalone_fk.columns
            ):
                results.append(
                    _find_hourly_orphans(df, standalone_fk, read(standalone_fk.parent))
                )
                uncovered_fks.remove(standalone_fk)
        if uncovered_fks or secondary_key:
            remaining_rules = Constraints(
                unique=secondary_key, foreign_keys=uncovered_fks
            )
            results.append(_count_table_violations(df, remaining_rules, read))
        return union_all(results)

    checks = dict(rules.checks)
    if rules.not_null:
        checks["not_null"] = _all_not_null_sql(rules.not_null)
    fk_columns = sorted({column for fk in rules.foreign_keys for column in fk.columns})
    counts = (
        (_with_hour_bitmask(df, ts_col) if ts_col else df)
        .groupBy(*(key or fk_columns))
        .agg(
            F.count("*").alias("_n_rows"),
            F.expr("bit_count(bit_or(_hour))" if ts_col else "1").alias("_n_keys"),
            *(
                F.expr(f"count_if(NOT ({condition})) AS _{name}")
                for name, condition in checks.items()
            ),
        )
    )
    rule_names = list(checks)
    if key:
        rule_names.append("primary_key" if rules.primary_key else "unique")
        null_key_violations = "_n_rows" if rules.primary_key else 0
        key_violations = (
            f"if({_all_not_null_sql(key)}, _n_rows - _n_keys, {null_key_violations})"
        )
        counts = counts.selectExpr("*", f"{key_violations} AS _{rule_names[-1]}")
    if key and fk_columns:
        sums = (F.expr(f"sum(_{name}) AS _{name}") for name in ("n_rows", *rule_names))
        counts = counts.groupBy(fk_columns).agg(*sums)
    for fk in rules.foreign_keys:
        if fk.rule not in rule_names:
            rule_names.append(fk.rule)
            counts = counts.withColumn(f"_{fk.rule}", F.expr("0L"))
        counts = _count_orphans(counts, fk, read(fk.parent))
    totals = (
        f"coalesce(sum(_{name}), 0) AS `{name}`" for name in ("n_rows", *rule_names)
    )
    return counts.selectExpr(*totals).unpivot(
        "n_rows", rule_names, "rule", "violations"
    )


def _count_orphans(counts: DataFrame, fk: ForeignKey, parent: DataFrame) -> DataFrame:
    parent_keys = parent.select(
        *(fk.parent_columns or fk.columns), F.lit(True)
    ).distinct()
    if (
        fk.parent.sliced_by
    ):  # Avoid a broadcast: it grows over time, even if its keys compress well.
        parent_keys = parent_keys.hint("merge")
    orphan_count = F.expr(
        f"if({_all_not_null_sql(fk.columns)} AND _known IS NULL, _n_rows, _{fk.rule})"
    )
    return (
        counts.join(parent_keys.toDF(*fk.columns, "_known"), list(fk.columns), "left")
        .withColumn(f"_{fk.rule}", orphan_count)
        .drop("_known")
    )


def violations(
    rules: Mapping[Table, Constraints], read: Callable[[Table], DataFrame]
) -> DataFrame:
    """Count rows and violations per table and rule. A key's first row is not a duplicate."""
    return union_all(
        _count_table_violations(
            read(table).filter(constraints.applies_to), constraints, read
        ).select(F.lit(table.name).alias("table_name"), "rule", "n_rows", "violations")
        for table, constraints in rules.items()
    )


def check_partition_health(
    tables: Mapping[str, DataFrame], utc_months: Collection[str]
) -> DataFrame:
    """Count each table's rows and months that fall outside the expected UTC months."""
    first_of_month = F.trunc(calendar.utc_date("ts_utc"), "month").alias("first_day")
    monthly_counts = union_all(
        df.groupBy(F.lit(name).alias("table_name"), first_of_month).count()
        for name, df in tables.items()
    )
    zero_counts = create_literal_df(
        monthly_counts.sparkSession,
        [(name, 0) for name in tables],
        "table_name string, count bigint",
    )
    is_outside = F.isnotnull("first_day") & ~F.col("first_day").isin(
        *map(first_day, utc_months)
    )
    return (
        union_all([monthly_counts, zero_counts])
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_outside, F.col("count")).otherwise(0)).alias(
                "rows_outside"
            ),
            F.count_if(is_outside).alias("months_outside"),
        )
    )
