import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanetrust.llm import frames, tokens
from lanetrust.llm.components import connected_components
from lanetrust.session import create_literal_df
from tests.llm.corpus import documents
from tests.support.compare import collect_sorted

PATTERNS = {
    tokens.WORDS: rb"\S+",
    tokens.ALPHANUMERIC_WORDS: rb"[0-9A-Za-z\x80-\xff]+",
    tokens.WORDS_AND_PUNCTUATION: rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+",
}


@given(
    st.lists(st.text("ab é\0\n\v.!\xa0", max_size=12)),
    st.sampled_from(list(PATTERNS)),
    st.integers(1, 3),
)
def test_ngram_hashes_match_iff_tokens_match(texts, alphabet, width):
    tokenized = [re.findall(PATTERNS[alphabet], text.encode()) for text in texts]
    ngrams = [
        tuple(doc[i : i + width])
        for doc in tokenized
        for i in range(len(doc) - width + 1)
    ]
    actual = tokens.Tokens([text.encode() for text in texts], alphabet)
    _, hashes = actual.ngrams(width)
    assert list(actual.counts) == list(map(len, tokenized))
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_chunks_are_bounded_and_do_not_split_texts():
    long_text = "x" * tokens.CHUNK_BYTES
    chunks = list(
        tokens.iter_text_chunks(
            pa.array([long_text + "y", None, *"a" * tokens.CHUNK_ROWS])
        )
    )
    assert list(map(len, chunks)) == [1, tokens.CHUNK_ROWS, 1]
    assert chunks[0][0].endswith(b"y") and chunks[1][0] == b""


def test_filters_by_id_above_broadcast_threshold(spark, monkeypatch):
    docs_df = documents(spark, "abc")
    ids_df = create_literal_df(spark, [(1,), (1,), (None,)], "doc_id long")
    assert frames.fits_broadcast(ids_df)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 100)
    assert not frames.fits_broadcast(ids_df)
    assert collect_sorted(frames.keep_ids(docs_df, ids_df), "text") == [("b",)]
    assert collect_sorted(frames.exclude_ids(docs_df, ids_df), "text") == [
        ("a",),
        ("c",),
    ]


def test_group_aggregate_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(9000).selectExpr("id", "least(id, 1000) AS key")
    counts_df = frames.with_group_aggregates(
        skewed_df, "key", F.count("*").alias("n"), spread_by="id"
    )
    partition_counts = collect_sorted(
        counts_df.groupBy(F.spark_partition_id(), "n").count(), "n", "count"
    )
    assert sum(count for _, count in partition_counts) == 9000
    assert max(count for n, count in partition_counts if n == 8000) < 2500


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain = [(37 * step % 101, 37 * (step + 1) % 101) for step in range(100)]
    star = [(300, leaf) for leaf in range(200, 260)]
    edges_df = create_literal_df(
        spark, [*chain, *star, *star, (7, 7), (400, 400), (None, 401)], "a long, b long"
    )
    assert collect_sorted(connected_components(edges_df), "node", "component") == [
        *((node, 0) for node in range(1, 101)),
        *((node, 200) for node in (*range(201, 260), 300)),
    ]
