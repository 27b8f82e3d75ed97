import re
from collections import Counter

import numpy as np
import pytest

from lanetrust.llm import queries
from lanetrust.llm.quality import QualityRules, fit_log_ratios, evaluate_quality
from tests.llm.corpus import (
    documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import records, collect_sorted

NEUTRAL = np.zeros(16)
# Synthetic texts covering the boundary cases of every rule.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n \n\t",
    "a\nb\na\n\n\na \na\r\n",
    "é\xa0ü 😀 <#> |$%&*\x1c\0",
    make_text(19, 1),
    make_text(20, 1),
    "x " * 9,
    f"{make_text(9, 2)} {make_text(42, 3)} {make_text(9, 2)}",
    f"{make_text(9, 2)} {make_text(41, 3)}\n{make_text(9, 2)}",
    f"{make_text(8, 2)} {make_text(300_000, 4)} {make_text(8, 2)} #",
]


def reference_metrics(text: str | None) -> dict:
    text = text or ""
    tokenize = re.compile(r"[^ \t-\r]+").findall
    tokens = tokenize(text)
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in text.split("\n") if tokenize(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def test_metrics_match_reference_implementation(spark, sample):
    texts = EDGE_CASE_TEXTS + [
        row["text"] for row in read_sample_rows(sample, "documents")
    ]
    for row in records(evaluate_quality(documents(spark, texts), NEUTRAL)):
        assert reference_metrics(row["text"]).items() <= row.items()
        assert row["kept"] != row["base_failed"]


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def extract_ngrams(text: str) -> list:
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, tokens[1:])]

    texts = ["a b, a b", "a!! c!! b", "c"]
    n_buckets = 1 << 16
    target_counts = Counter(extract_ngrams(texts[0]))
    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))

    def raw_probability(ngram) -> float:
        return (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)

    def smoothed_ratio(ngram) -> float:
        return (target_counts[ngram] + 1) / (
            target_counts.total() * raw_probability(ngram) + 1
        )

    normalizer = sum(
        raw_probability(ngram) * smoothed_ratio(ngram)
        for ngram in [*raw_counts, *range(n_buckets - len(raw_counts))]
    )
    docs = documents(spark, texts)
    scored = evaluate_quality(
        docs, fit_log_ratios(docs.filter("doc_id = 0"), docs, n_buckets)
    )
    expected = [
        np.log(
            [smoothed_ratio(ngram) / normalizer for ngram in extract_ngrams(text)]
        ).mean()
        for text in texts
    ]
    assert [
        score for _, score in collect_sorted(scored, "doc_id", "score")
    ] == pytest.approx(expected)


@pytest.mark.parametrize("every", [2, 20])
def test_held_out_predictions_match_labels(spark, sample, every):
    docs, labels = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    scored = queries.evaluate_quality_with_labels(
        docs, labels.filter(f"doc_id % {every} = 0")
    )
    held_out = scored.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(collect_sorted(held_out, "quality", "kept"))
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] >= 10 > 9 * confusion_matrix[0, True]
    )


def test_min_score_threshold_is_inclusive(spark):
    docs = documents(spark, [make_text(30, 1)])
    kept_flags = [
        evaluate_quality(docs, NEUTRAL, QualityRules(min_score=threshold)).first().kept
        for threshold in (0, 1e-9)
    ]
    assert kept_flags == [True, False]


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark):
    empty_docs = documents(spark, [])
    duplicate_docs = with_conflicting_columns(
        documents(spark, [make_text(30, 1)] * 2), "kept", "N_WORDS", "score"
    )
    log_ratios = fit_log_ratios(empty_docs, duplicate_docs)
    assert not log_ratios.any() and evaluate_quality(empty_docs, log_ratios).isEmpty()
    scored = evaluate_quality(duplicate_docs, log_ratios)
    assert (
        collect_sorted(scored, "n_words", "score", "kept", "Fields")
        == [(30, 0, True, "mine")] * 2
    )
