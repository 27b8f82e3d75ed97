"""Tests for skew joins and for operator results when lookups are too large to broadcast."""

from collections import Counter

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lanetrust.llm import (
    chat,
    components,
    frames,
    queries,
    site_templates,
    warc,
    warc_writer,
)
from lanetrust.session import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import collect_sorted

INTERNAL_COLUMN_NAMES = (
    "listed",
    "hot_key",
    "slices",
    "slice",
    "served",
    "mask",
    "block",
)


@pytest.fixture
def unaided(spark) -> SparkSession:
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_join_spreads_hot_key_across_tasks_without_losing_rows(unaided, hot_key):
    df = unaided.range(24_000).selectExpr(
        "id", f"int(if(id < 6, id, {hot_key})) AS key"
    )
    lookup_rows = [
        (1, "one"),
        (2, "two"),
        (2, "again"),
        (7, "hot"),
        (None, "hot"),
        (9, "unused"),
    ]
    lookup = create_literal_df(unaided, lookup_rows, "key long, name string")
    df = with_conflicting_columns(df, *INTERNAL_COLUMN_NAMES)
    joined = frames.skew_join(df, lookup, F.col("key"), "left", spread_by=["id"])
    assert joined.columns == [*df.columns, "name"]
    counts = dict(joined.groupBy("name").count().collect())
    assert counts == {None: 4, "one": 1, "two": 1, "again": 1, "hot": 23_994}
    partition_counts = joined.groupBy(F.spark_partition_id()).agg(
        F.count("name").alias("rows")
    )
    assert max(collect_sorted(partition_counts, "rows")) < (6000,)


def test_slice_size_grows_to_limit_hot_key_count(unaided, monkeypatch):
    monkeypatch.setattr(frames, "MAX_HOT_KEYS", 4)
    df = unaided.range(8000).selectExpr("id", "id % 4 AS key")
    lookup = unaided.range(4).selectExpr("id", "id AS name")
    joined = frames.skew_join(df, lookup, F.col("key"), spread_by=["id"])
    assert (
        collect_sorted(joined.groupBy(F.spark_partition_id(), "name").count(), "count")
        == [(2000,)] * 4
    )


def test_large_component_merge_is_spread_across_tasks(unaided, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    df = unaided.range(24_000).selectExpr(
        "id AS doc_id", "least(id, 2) AS component_id"
    )
    component_mapping = create_literal_df(
        unaided, [(2, 1)], "node long, component long"
    )
    merged = components.merge_components(df, component_mapping, spread_by="doc_id")
    assert dict(merged.groupBy("component_id").count().collect()) == {0: 1, 1: 23_999}
    partition_counts = merged.groupBy(F.spark_partition_id(), "component_id").count()
    assert max(collect_sorted(partition_counts, "count")) < (6000,)


def test_null_url_page_extraction_is_spread_across_tasks(unaided, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(frames, "MIN_SLICE_ROWS", 16)
    pages = unaided.range(2000).selectExpr(
        "string(NULL) AS url", "concat('<p>', id) AS html"
    )
    schema = "host string, site_wide array<long>, recurring array<long>"
    templates = create_literal_df(unaided, [("a.test", [], [1])], schema)
    extracted = site_templates.extract_main_text(pages, templates)
    partition_ids, texts = zip(
        *extracted.select(F.spark_partition_id(), "text").collect()
    )
    assert sorted(map(int, texts)) == list(range(2000))
    assert max(Counter(partition_ids).values()) < 500


@pytest.mark.parametrize("broadcast_bytes", [0, frames.BROADCAST_BYTES])
@pytest.mark.parametrize("kind", ["long", "string"])
def test_id_filters_distinguish_adjacent_ids(spark, monkeypatch, kind, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    filter_ids = [None, -(2**63), -65, -1, 63, 64, 2**63 - 1]
    other_ids = [-64, -63, 0, 1, 127, 2**63 - 2]

    def make_id_df(ids: list):
        df = create_literal_df(spark, zip(ids), "number long")
        return with_conflicting_columns(
            df.withColumn("doc_id", F.col("number").cast(kind)), *INTERNAL_COLUMN_NAMES
        )

    docs = make_id_df(filter_ids + other_ids)
    ids_df = make_id_df(filter_ids * 2)
    matched = frames.keep_ids(docs, ids_df)
    unmatched = frames.exclude_ids(docs, ids_df)
    assert matched.columns == unmatched.columns == docs.columns
    assert (collect_sorted(matched, "number"), collect_sorted(unmatched, "number")) == (
        [*zip(filter_ids)],
        [*zip(other_ids)],
    )


def test_excludes_millions_of_dense_ids_without_shuffling_documents(unaided):
    docs = unaided.range(6_000_000).toDF("doc_id")
    filtered = frames.exclude_ids(docs, docs.filter("doc_id % 3 > 0"))
    assert (
        "hashpartitioning"
        not in filtered._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted(
        filtered.groupBy(F.expr("doc_id % 3 AS rest")).count(), "rest", "count"
    ) == [(0, 2_000_000)]


def chat_digests(spark: SparkSession, folder: str):
    template = chat.ChatTemplate.from_file()
    turns = queries.read_table(spark, folder, "conversations")
    formatted = chat.format_conversations(turns, template, chat.SplitConfig(turns=3))
    return chat.compute_conversation_digests(formatted, template)


@pytest.mark.parametrize(
    "query",
    [
        queries.document_quality,
        queries.benchmark_contamination,
        queries.page_texts,
        queries.source_mix,
        queries.near_duplicate_groups,
        chat_digests,
    ],
)
def test_salted_joins_match_broadcast_joins(spark, sample, monkeypatch, query):
    expected = sorted(query(spark, sample).collect())
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(frames, "MIN_SLICE_ROWS", 1)
    assert sorted(query(spark, sample).collect()) == expected


def test_salted_join_resolves_frequently_revisited_page(unaided, monkeypatch, tmp_path):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    # Synthetic pages; all but ten have identical content.
    pages = unaided.range(2000).selectExpr(
        "id AS page_id",
        "'http://a.test/' AS url",
        "repeat(string(least(id, 10)), 100) AS html",
    )
    warc_writer.write_archives(pages, str(tmp_path))
    records = warc.resolve_revisits(warc.read_archives(unaided, str(tmp_path))).select(
        warc_writer.page_id(F.col("record_id")).alias("page_id"),
        F.col("payload").cast("string"),
        "record_type",
    )
    assert collect_sorted(records, *records.columns) == [
        (n, str(min(n, 10)) * 100, "revisit" if n > 10 else "response")
        for n in range(2000)
    ]
