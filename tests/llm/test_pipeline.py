"""Tests for the corpus pipeline. The documents injected into the sample are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lanetrust.llm.queries import read_table
from lanetrust.session import create_literal_df, materialize
from tests.llm.corpus import (
    documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted


@pytest.fixture(scope="module")
def clean_texts(sample) -> list[str]:
    """Return long, high-quality English texts, with word order reversed to avoid duplicates."""
    high_quality_ids = {
        row["doc_id"] for row in read_sample_rows(sample, "labels") if row["quality"]
    }
    rows = (
        row
        for row in read_sample_rows(sample, "documents")
        if row["doc_id"] in high_quality_ids
    )
    token_lists = (
        row["text"].split()
        for row in rows
        if row["lang"] == "en" and row["n_chars"] > 2000
    )
    return [" ".join(reversed(tokens)) for tokens in token_lists]


def test_each_stage_drops_expected_documents_and_preserves_columns(
    spark, sample, clean_texts
):
    first, second, third, *other_texts = clean_texts
    dropped_by_stage = {
        "quality": [None, "", " | ".join(first.split())],
        "language": [" ".join(map(str, range(50)))],
        "near_duplicates": [second, f"{second} indeed"],
        "decontamination": [
            f"{third}\n{read_sample_rows(sample, 'benchmark')[2]['text']}"
        ],
    }
    long_text = " ".join(
        random.Random(1).choices(" ".join(other_texts).split(), k=200_000)
    )
    dropped_by_stage["quality"].append(f"{long_text} {long_text}")
    dropped_by_stage["near_duplicates"].append(f"{long_text} indeed")
    benchmark_text = read_sample_rows(sample, "benchmark")[3]["text"]
    dropped_by_stage["decontamination"].append(
        " ".join([*reversed(long_text.split()), benchmark_text])
    )
    cases = [(second, None), (" ".join(other_texts), None), (long_text, None)]
    cases += [
        (text, stage) for stage, texts in dropped_by_stage.items() for text in texts
    ]
    injected_rows = [
        (i - 100, text, None, None, None) for i, (text, _) in enumerate(cases)
    ]
    sample_docs = read_table(spark, sample, "documents")
    docs = sample_docs.union(
        create_literal_df(
            spark, [*injected_rows, injected_rows[0]], sample_docs.schema.toDDL()
        )
    )
    docs = with_conflicting_columns(
        docs, "kept", "score", "lang_pred", "component_id", "size"
    )
    columns, remaining_cases = docs.columns, dict(enumerate(cases, -100))

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sample))
        remaining_cases = {
            doc_id: case for doc_id, case in remaining_cases.items() if case[1] != name
        }
        assert docs.columns == columns
        assert set(collect_sorted(docs.filter("doc_id < 0"), "doc_id", "score")) == {
            (n, "mine") for n in remaining_cases
        }
    assert (
        docs.count()
        == docs.select("doc_id").distinct().count()
        > 0.65 * sample_docs.count()
    )

    mixed = materialize(mix_stage(spark, docs, sample))
    word_count = F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("words")
    source_totals = (
        mixed.filter("source IS NOT NULL").groupBy("source", "target").agg(word_count)
    )
    assert all(
        abs(n_words - target) < 20
        for n_words, target in collect_sorted(source_totals, "words", "target")
    )
    assert collect_sorted(mixed.select("epoch").distinct(), "epoch") == [(0,), (1,)]


def test_pipeline_handles_empty_corpus(spark, sample, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        read_table(spark, sample, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_language_filter_keeps_texts_with_letters_when_no_labels_exist(spark, sample):
    docs = documents(spark, [make_text(5, 1), "123", None])
    assert collect_sorted(
        corpus_pipeline.filter_language(spark, docs, sample), "doc_id"
    ) == [(0,)]
