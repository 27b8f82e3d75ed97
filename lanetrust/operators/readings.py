"""Validate and deduplicate typed reading lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetrust.functions import calendar
from lanetrust.layouts import NEW, NEW_DETECTORS, CutoverPolicy, SourceFormat, Policy
from lanetrust.months import LOCAL_ZONE
from lanetrust.operators.ranking import first_per_group
from lanetrust.operators.sieve import split_by_bloom_filter


def is_valid(kind: SourceFormat) -> Column:
    """Check that a line has a key (ID or name), a date in its delivery month and a valid hour."""
    return F.isnotnull(kind.key) & calendar.in_month(kind.date) & _has_valid_hour(kind)


def _has_valid_hour(kind: SourceFormat) -> Column:
    return F.expr(f"{kind.hour} BETWEEN 0 AND 23")


def with_completeness(lines: DataFrame, kind: SourceFormat) -> DataFrame:
    """Add ``n_measures``, the number of non-null measures per line, if not already present.

    Counting once lets the optimizer prune otherwise unused measure columns before any shuffle.
    """
    if "n_measures" in lines.columns:
        return lines
    non_null_count = " + ".join(
        f"CAST({name} IS NOT NULL AS INT)" for name in kind.measures
    )
    return lines.selectExpr("*", f"{non_null_count} AS n_measures")


def is_late(grace_days: int = 3) -> Column:
    """Check whether a line arrived after the grace period that follows its month."""
    next_month = F.add_months(calendar.month_start("month_key"), 1)
    return calendar.utc_date("ingested_at") >= F.date_add(next_month, grace_days)


def get_rejected_lines(
    lines: DataFrame, kind: SourceFormat, policy: Policy = CutoverPolicy()
) -> DataFrame:
    """Return the lines rejected from staging, with the first failed check as ``reason``."""
    reason = (
        F.when(F.col(kind.date).isNull(), "no_date")
        .when(F.col(kind.hour).isNull(), "no_hour")
        .when(~calendar.in_month(kind.date), "outside_month")
        .when(~_has_valid_hour(kind), "bad_hour")
        .when(F.col(kind.key).isNull(), "no_key")
        .when(~policy.allows(kind.layout), "wrong_layout")
    )
    return lines.withColumn("reason", reason).filter("reason IS NOT NULL")


def deduplicate_lines(
    lines: DataFrame,
    kind: SourceFormat,
    position: Sequence[str] = ("line_id",),
    keep_repeated_hour: bool = False,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Keep the most complete valid line per key and local hour, breaking ties by latest delivery.

    ``position`` lists the columns that define delivery order. The two readings of the repeated DST
    fall-back hour count as duplicates, unless ``keep_repeated_hour`` distinguishes them by ``utc``.

    The shuffle key includes the hour and each map task emits one line per key, so repeated
    deliveries from one detector do not cause skew.
    """
    valid = with_completeness(lines.filter(is_valid(kind)), kind)
    order_by = [f"{column} DESC" for column in ("n_measures", *position)]
    keys = [*kind.slot, "month_key"]
    if keep_repeated_hour and kind.layout == NEW:
        earliest = calendar.earliest_hour_start(kind.date, kind.hour, zone)
        is_repeated = earliest < calendar.latest_hour_start(kind.date, kind.hour, zone)
        valid = valid.withColumn(
            "is_first_of_two", is_repeated & earliest.eqNullSafe(F.col("utc"))
        )
        keys.append("is_first_of_two")
    return first_per_group(valid, keys, order_by)


def deduplicate_lines_with_prefilter(
    lines: DataFrame,
    kind: SourceFormat,
    keep_repeated_hour: bool = False,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return the same rows as ``deduplicate_lines``, shuffling only potential duplicates.

    Duplicate hours are found from one row of hourly counts per key and day. The input is scanned
    three times, so it should be read directly from files.
    """
    valid = with_completeness(lines.filter(is_valid(kind)), kind)
    counts_sql = ", ".join(f"count_if({kind.hour} = {hour})" for hour in range(24))
    duplicate_keys = (
        valid.groupBy(kind.key, kind.date)
        .agg(F.expr(f"array({counts_sql}) AS counts"))
        .selectExpr(
            kind.key, kind.date, f"posexplode(counts) AS ({kind.hour}, n_lines)"
        )
        .filter("n_lines > 1")
    )
    candidates, unique_lines = split_by_bloom_filter(
        valid, duplicate_keys.select(*kind.slot)
    )
    deduped = deduplicate_lines(
        candidates, kind, keep_repeated_hour=keep_repeated_hour, zone=zone
    )
    return deduped.select(unique_lines.columns).union(unique_lines)


def deduplicate_lines_with_counts(lines: DataFrame, kind: SourceFormat) -> DataFrame:
    """Apply ``deduplicate_lines`` and add the number of distinct valid lines per key and hour."""
    keys = [*kind.slot, "month_key"]
    counts = (
        lines.filter(is_valid(kind))
        .groupBy(keys)
        .agg(F.expr("count(DISTINCT line_id) n_lines"))
    )
    duplicate_counts = counts.filter("n_lines > 1").hint("merge")
    return (
        deduplicate_lines(lines, kind)
        .join(duplicate_counts, keys, "left")
        .fillna({"n_lines": 1})
    )


def reading_timestamp(kind: SourceFormat, zone: str = LOCAL_ZONE) -> Column:
    """Return a reading's start time: the device timestamp, or else its local date and hour."""
    derived_ts = calendar.latest_hour_start(kind.date, kind.hour, zone)
    return F.coalesce("utc", derived_ts) if kind.layout == NEW else derived_ts


def resolve_local_time(zone: str = LOCAL_ZONE) -> Column:
    """Return a new-layout line's ``local_time``, falling back to ``utc``, then date and hour."""
    derived_ts = calendar.earliest_hour_start(
        NEW_DETECTORS.date, NEW_DETECTORS.hour, zone
    )
    return F.coalesce("local_time", "utc", derived_ts)


def hour_bit(kind: SourceFormat) -> Column:
    """Encode a valid line's hour as a 24-bit mask, so ``bit_or`` gives a day's distinct hours."""
    return F.expr(f"shiftleft(1, {kind.hour})")


def summarize_reporting_keys(lines: DataFrame, kind: SourceFormat) -> DataFrame:
    """Return the distinct hour count and the first and last date per month and key."""
    return (
        lines.filter(is_valid(kind))
        .groupBy("month_key", kind.key, kind.date)
        .agg(F.bit_or(hour_bit(kind)).alias("hours"))
        .groupBy("month_key", kind.key)
        .agg(
            F.sum(F.bit_count("hours")).alias("n_hours"),
            F.min(kind.date).alias("first_date"),
            F.max(kind.date).alias("last_date"),
        )
    )
