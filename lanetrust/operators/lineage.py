"""Lineage reports over the run logs: per-file ingestion decisions and run outcomes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanetrust.operators.manifest import FAILED, INGESTED, MISSING, SKIPPED, SUCCESS

RUNNING, PARTIAL = "running", "partial"
COMPLETED = "completed"
COMPLETED_WITH_ERRORS = "completed_with_errors"
MAX_NOTE_LENGTH = 500

_ACTIONS = (INGESTED, SKIPPED, MISSING, FAILED)


def build_file_history(run_files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return every logged decision with its source's month and layout, where known."""
    sources = manifest.select("source_url", "month_key", "dataset_version")
    return run_files.join(sources, "source_url", "left").selectExpr(
        "run_id",
        *sources.columns,
        "action AS decision",
        "message AS reason",
        "created_at AS decided_at",
        "row_count",
    )


def get_recent_files(history: DataFrame, since: datetime, limit: int) -> DataFrame:
    """Return the latest decisions at or after ``since``, applying the limit before ranking."""
    order_by = (F.desc("decided_at"), "run_id", "source_url")
    recent = (
        history.filter(F.col("decided_at") >= since).orderBy(*order_by).limit(limit)
    )
    return recent.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def find_changed_months(history: DataFrame) -> DataFrame:
    """Return the months for which each run ingested files. These months must be rebuilt."""
    return (
        history.filter((F.col("decision") == INGESTED) & F.isnotnull("month_key"))
        .groupBy("run_id", "month_key")
        .agg(
            F.count("*").alias("n_files"),
            F.expr("coalesce(sum(row_count), 0) AS n_rows"),
        )
    )


def _action_counts() -> list[Column]:
    return [F.count_if(F.col("action") == action).alias(action) for action in _ACTIONS]


def _highest_priority_outcome() -> Column:
    """Derive the highest-priority outcome from the action counts."""
    return (
        F.when(F.col(FAILED) > 0, "failed")
        .when(F.col(INGESTED) > 0, "ingested")
        .when(F.col(MISSING) > 0, "missing")
        .otherwise("unchanged")
    )


def summarize_ingestion_runs(runs: DataFrame, run_files: DataFrame) -> DataFrame:
    """Count each run's decisions by action and add the highest-priority ``outcome``."""
    counts = run_files.groupBy("run_id").agg(
        *_action_counts(),
        F.count_if(~F.col("action").isin(*_ACTIONS)).alias("other_actions"),
    )
    return (
        runs.select("run_id", "triggered_by")
        .join(counts, "run_id", "left")
        .fillna(0)
        .withColumn("outcome", _highest_priority_outcome())
    )


def summarize_month_outcomes(months: DataFrame, decisions: DataFrame) -> DataFrame:
    """Summarize action counts, landed rows, missing source formats and ``outcome`` per month."""
    missing_kinds = F.collect_set(F.when(F.col("action") == MISSING, F.col("kind")))
    counts = decisions.groupBy("month_key").agg(
        *_action_counts(),
        F.sum("row_count").alias("rows_landed"),
        F.array_join(F.sort_array(missing_kinds), ",").alias("missing_kinds"),
    )
    return (
        months.join(counts, "month_key", "left")
        .fillna(0)
        .fillna({"missing_kinds": ""})
        .withColumn("outcome", _highest_priority_outcome())
    )


def _set_payload_key(key: str, value_sql: str) -> Column:
    """Set a key in the ``payload`` JSON. Non-object text is nested under a ``payload`` key."""
    entries_sql = """coalesce(
        try_cast(try_parse_json(coalesce(payload, '{}')) AS MAP<STRING, VARIANT>),
        map('payload', CAST(payload AS VARIANT)))"""
    return F.expr(f"""to_json(map_concat(
        map_filter({entries_sql}, (key, value) -> key != '{key}'),
        map('{key}', to_variant_object({value_sql}))))""")


def close_open_runs(runs: DataFrame, run_files: DataFrame) -> DataFrame:
    """Return the run log with open runs finalized from their logged files and flagged ``closed``.

    Runs with no logged files stay open.
    """
    is_failure_sql = f"action IN ('{FAILED}', 'error')"
    outcomes = run_files.groupBy("run_id").agg(
        F.count("*").alias("n_files"),
        F.expr(f"count_if({is_failure_sql}) AS n_failed"),
        F.max("created_at").alias("last_file_at"),
        F.expr(
            f"""min(struct(created_at, source_url, left(message, {MAX_NOTE_LENGTH}) AS note))
            FILTER (WHERE {is_failure_sql}) AS first_failure"""
        ),
    )
    closed = (F.col("status") == RUNNING) & F.isnotnull("n_files")
    failed = closed & (F.col("n_failed") > 0)
    payload = _set_payload_key(
        "outcome", "struct(n_files AS files, n_failed AS failed)"
    )
    return (
        runs.join(outcomes, "run_id", "left")
        .withColumns(
            {
                "status": F.when(failed, FAILED)
                .when(closed, SUCCESS)
                .otherwise(F.col("status")),
                "ended_at": F.when(closed, F.col("last_file_at")).otherwise(
                    F.col("ended_at")
                ),
                "notes": F.when(failed, F.col("first_failure.note")).otherwise(
                    F.col("notes")
                ),
                "payload": F.when(closed, payload).otherwise(F.col("payload")),
                "closed": closed,
            }
        )
        .select(*runs.columns, "closed")
    )


def run_summary(month_runs: DataFrame) -> DataFrame:
    """Summarize monthly run statuses per batch request. Guardrail stops are not failures."""
    failed = ~F.col("status").isin(SUCCESS, PARTIAL)
    has_month = F.isnotnull("source_year") & F.isnotnull("source_month")
    month = F.when(
        failed & has_month, F.format_string("%d_%02d", "source_year", "source_month")
    )
    return (
        month_runs.filter("ingestion_run_id IS NOT NULL")
        .groupBy("ingestion_run_id")
        .agg(
            F.count("*").alias("n_months"),
            F.count_if(F.col("status") == SUCCESS).alias("n_ok"),
            F.count_if(F.col("status") == PARTIAL).alias("n_skipped"),
            F.count_if(failed).alias("n_failed"),
            F.when(F.bool_or(failed), COMPLETED_WITH_ERRORS)
            .otherwise(COMPLETED)
            .alias("status"),
            F.array_join(F.sort_array(F.collect_set(month)), ",").alias(
                "failed_months"
            ),
        )
    )
