import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanetrust.llm import mixing, queries
from lanetrust.llm.mixing import (
    MixConfig,
    fit_budget,
    solve_knapsack,
    plan_mix,
    allocate_source_targets,
    apply_mix_plan,
)
from lanetrust.session import create_literal_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import records, collect_sorted


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 6), min_size=1, max_size=4),
    st.integers(0, 150),
)
def test_knapsack_finds_total_closest_to_budget(counts_by_length, budget):
    lengths = np.array(list(counts_by_length))
    counts = np.array(list(counts_by_length.values()))
    totals = (
        lengths @ selection
        for selection in product(*(range(count + 1) for count in counts))
    )
    selected_counts = solve_knapsack(lengths, counts, budget, seed=1)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert lengths @ selected_counts == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


@given(
    st.dictionaries(st.integers(1, 90), st.integers(1, 7), min_size=1, max_size=4),
    st.floats(0, 1),
    st.integers(0, 60),
)
@settings(max_examples=1000, deadline=None)
def test_fit_budget_finds_closest_total_with_lengths_above_and_below_reserve(
    counts_by_length, fraction, reserve
):
    lengths = np.array(list(counts_by_length))
    counts = np.array(list(counts_by_length.values()))
    budget = int(fraction * (lengths @ counts))
    totals = np.array(list(product(*(range(count + 1) for count in counts)))) @ lengths
    selected_counts = fit_budget(lengths, counts, budget, MixConfig(reserve=reserve))
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert lengths @ selected_counts == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


@pytest.mark.parametrize(
    ("stock", "budget", "total"),
    [
        ({60_000: 3, 200_000: 1}, 200_000, 200_000),
        ({60_001: 10**6, 200_000: 10**6}, 10**11 + 12_345, 10**11 + 12_345),
        ({1: 1, 200_000: 10**9}, 10**13 + 77, 10**13 + 1),
    ],
)
def test_fit_budget_swaps_long_documents_at_any_budget_size(stock, budget, total):
    lengths = np.array(list(stock))
    counts = np.array(list(stock.values()))
    assert lengths @ fit_budget(lengths, counts, budget, MixConfig()) == total


def test_mixing_does_not_shuffle_text(spark, sample):
    mix_plan = plan_mix(
        queries.read_table(spark, sample, "documents"), queries.SOURCE_WEIGHTS
    )
    assert (
        "- Exchange"
        not in apply_mix_plan(mix_plan)._jdf.queryExecution().executedPlan().toString()
    )


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(3, 20_000)
    counts = 10**10 // lengths
    budget = int(lengths @ counts) // 3 + 1
    selected_counts = fit_budget(lengths, counts, budget, MixConfig())
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(1 / 3, abs=1e-4)


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 3)), min_size=1, max_size=8)
)
def test_source_targets_match_iterative_redistribution(sources):
    sizes, weights = (np.array(column) for column in zip(*sources))
    is_capped = np.zeros(len(sizes), bool)
    while True:
        remaining_budget = 1.5 * sizes.sum() - 2 * sizes[is_capped].sum()
        expected = np.where(
            is_capped, 2 * sizes, remaining_budget * weights / weights[~is_capped].sum()
        )
        if (expected <= 2 * sizes).all():
            break
        is_capped |= expected > 2 * sizes
    by_source = (dict(enumerate(column.tolist())) for column in (sizes, weights))
    assert list(
        map(float, allocate_source_targets(*by_source, MixConfig(1.5)).values())
    ) == pytest.approx(expected)


def test_sample_mix_minimizes_target_error_with_whole_documents(spark, sample):
    rows = records(queries.source_mix(spark, sample))
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_sample_rows(sample, "documents")
    }
    assert {row["doc_id"]: row["size"] for row in rows} == sizes and len(rows) == len(
        sizes
    )
    by_source = defaultdict(list)
    for row in rows:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        by_source[row["source"], row["source_size"], row["target"]].append(row)
    assert sum(target for *_, target in by_source) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    for (_, source_size, target), source_rows in by_source.items():
        subset_sums = {0}
        for row in source_rows:
            subset_sums |= {total + row["size"] for total in subset_sums}
        min_error = min(
            abs(total - round(target) % source_size) for total in subset_sums
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - round(target)) == min_error
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rows = [
        (n, "word " * random.Random(n).choice([1, 1, 1, 5]), None, "hot")
        for n in range(600)
    ]
    docs = create_literal_df(spark, rows, DOCUMENTS_SCHEMA)

    def sample_documents(df, seed: int) -> list[tuple]:
        return collect_sorted(
            apply_mix_plan(
                plan_mix(df, {"hot": 1}, MixConfig(0.5, seed=seed, slices=8))
            ),
            "doc_id",
            "size",
        )

    baseline = sample_documents(docs, 1)
    assert (
        baseline
        == sample_documents(docs.repartition(3), 1)
        != sample_documents(docs, 2)
    )
    assert 2 * sum(size for _, size in baseline) == sum(
        len(row[1].split()) for row in rows
    )


def test_handles_nulls_long_texts_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        *[(1, "w " * 100_000, None, "Z")] * 4,
        (2, "w " * 400_000, None, "a"),
        (None, "w " * 400_000, None, None),
        (3, None, None, None),
        (4, "", None, "é"),
    ]
    docs = with_conflicting_columns(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA),
        "size",
        "draw",
        "cell",
        "plan",
        "slice",
    )
    mix_plan = plan_mix(docs, mixing.cycle_weights(1, 4, 9, 7), MixConfig(1.0))
    assert collect_sorted(mix_plan, "source", "doc_id", "target", "copies", "draw") == [
        (None, None, 700_000, 2, "mine"),
        (None, 3, 700_000, 1, "mine"),
        *[("Z", 1, 100_000, 0, "mine")] * 3,
        ("Z", 1, 100_000, 1, "mine"),
        ("a", 2, 400_000, 1, "mine"),
        ("é", 4, 0, 0, "mine"),
    ]
    assert collect_sorted(apply_mix_plan(mix_plan), "doc_id", "epoch") == [
        (None, 0),
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_handles_custom_size_expression_and_unweighted_source(spark):
    docs = create_literal_df(
        spark, [(n, "abc", None, "ab"[n % 2]) for n in range(4)], DOCUMENTS_SCHEMA
    )
    mix_plan = plan_mix(docs, {"a": 1}, size=F.length("text"))
    assert collect_sorted(mix_plan, "source", "taken") == [
        ("a", 6),
        ("a", 6),
        ("b", 0),
        ("b", 0),
    ]


def test_handles_empty_input_and_rejects_too_many_sources(spark, monkeypatch):
    assert apply_mix_plan(
        plan_mix(documents(spark, []), queries.SOURCE_WEIGHTS)
    ).isEmpty()
    monkeypatch.setattr(mixing, "MAX_SOURCES", 0)
    with pytest.raises(ValueError, match="sources"):
        plan_mix(documents(spark, ["a"]), {})
