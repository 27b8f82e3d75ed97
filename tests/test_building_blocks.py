"""Test the merge, ranking, quantile and correlation operators."""

import random
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lanetrust.operators import quantiles, ranking
from lanetrust.operators.correlation import compute_pairwise_correlations
from lanetrust.operators.merge import MergeRule, insert_missing, merge
from lanetrust.session import create_literal_df
from tests.support.compare import assert_same_rows, collect_sorted


@pytest.mark.parametrize(
    ("rule", "matched"),
    [
        (MergeRule.OVERWRITE, ["new", None, "new"]),
        (MergeRule.KEEP, ["old", "old", None]),
        (MergeRule.NEW_IF_NOT_NULL, ["new", "old", "new"]),
        (MergeRule.FILL_IF_NULL, ["old", "old", "new"]),
    ],
)
def test_merge_rules(spark, rule, matched):
    existing = [
        (1, "old", "own"),
        (2, "old", "own"),
        (3, None, "own"),
        (4, "old", "own"),
    ]
    updates = [(1, "new"), (2, None), (3, "new"), (5, "new")]
    merged_df = merge(
        create_literal_df(spark, existing, "id int, value string, other string"),
        create_literal_df(spark, updates, "id int, value string"),
        ["id"],
        {"value": rule},
    )
    assert collect_sorted(merged_df, "id", "value", "other", "change") == [
        *((row_id, value, "own", "updated") for row_id, value in enumerate(matched, 1)),
        (4, "old", "own", "kept"),
        (5, "new", None, "inserted"),
    ]


def test_insert_missing_preserves_existing_rows(spark):
    existing_df = create_literal_df(spark, [(1, None)], "id int, value string")
    candidates_df = create_literal_df(
        spark, [(1, "new"), (2, "new")], "id int, value string"
    )
    assert collect_sorted(
        insert_missing(existing_df, candidates_df, ["id"]), "id", "value", "change"
    ) == [
        (1, None, "kept"),
        (2, "new", "inserted"),
    ]


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_below_and_above_window_group_limit_threshold(spark, limit):
    df = spark.range(4000).selectExpr("id", "if(id < 2, 'small', 'hot') AS grp")
    top_df = ranking.top_n_per_group(df, ["grp"], ["id DESC"], limit)
    assert top_df.columns == ["id", "grp", "rank"]
    hot_key_rows = [("hot", rank, 4000 - rank) for rank in range(1, limit + 1)]
    assert collect_sorted(top_df, "grp", "rank", "id") == [
        *hot_key_rows,
        ("small", 1, 1),
        ("small", 2, 0),
    ]


def test_lag_returns_previous_value_across_range_buckets(spark):
    rng = random.Random(2)
    positions_by_key = {
        "hot": sorted({*rng.sample(range(10**6), 5000), *range(-50, 0)}),
        "extreme": [-(2**63), 0, 2**63 - 2, 2**63 - 1],
        "close": [2**62, 2**62 + 1, 2**62 + 2],
        "single": [7],
    }
    rows = [
        (key, pos, f"{key} {pos}")
        for key, positions in positions_by_key.items()
        for pos in positions
    ]
    df = create_literal_df(spark, rows, "key string, at bigint, value string")
    expected = [
        (key, pos, None if prev_pos is None else f"{key} {prev_pos}")
        for key, positions in positions_by_key.items()
        for prev_pos, pos in zip([None, *positions], positions, strict=False)
    ]
    lagged_df = ranking.with_lag(df, "key", "at", "value", "previous")
    assert collect_sorted(lagged_df, "key", "at", "previous") == sorted(expected)


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = random.Random(3)
    return {
        "worked example": [10.0, 20.0, 30.0, 100.0],
        "single": [-4.0],
        "constant": [0.1] * 7,
        "ties": [float(rng.randint(-3, 3)) for _ in range(500)],
        "dense": [1 + rng.random() / 5000 for _ in range(501)],
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 6) for _ in range(1000)],
    }


@pytest.fixture(scope="module")
def numbers(spark, groups):
    rows = [(name, x) for name, values in groups.items() for x in [*values, None]]
    return create_literal_df(
        spark, [*rows, ("only null", None)], "grp string, x double"
    )


@pytest.mark.parametrize("quantile", [0, 0.5, 0.95, 1])
@pytest.mark.parametrize(
    "method", [quantiles.discrete_quantile, quantiles.continuous_quantile]
)
def test_quantiles_match_numpy(numbers, groups, method, quantile):
    expected = (
        {"grp": name, "n_values": len(values), "q": np.quantile(values, quantile)}
        for name, values in groups.items()
    )
    assert_same_rows(method(numbers, ["grp"], "x", quantile, "q"), expected)


def test_quantile_at_integer_rank_returns_exact_value(spark):
    # In double precision, 0.07 * 100 is slightly greater than 7.
    df = spark.range(101).selectExpr("0 AS grp", "id * 1e9 AS x")
    assert quantiles.continuous_quantile(df, ["grp"], "x", 0.07, "q").first().q == 7e9


def test_median_and_mad_match_numpy(numbers, groups):
    expected = (
        {
            "grp": name,
            "median": np.median(x),
            "mad": np.median(np.abs(x - np.median(x))),
        }
        for name, x in groups.items()
    )
    assert_same_rows(quantiles.compute_median_and_mad(numbers, ["grp"], "x"), expected)


def test_high_cardinality_median_and_mad_are_exact_with_compact_frequencies(spark):
    rng = np.random.default_rng(8)
    groups = {
        "rates": rng.random(100_001),
        "skewed": -rng.exponential(size=100_000),
        "median in a gap": np.concatenate(
            [rng.random(50_000), 3 + 2 * rng.random(50_000)]
        ),
        "mostly zero": np.concatenate([np.zeros(60_000), rng.random(50_000)]),
    }
    pdf = pd.concat(pd.DataFrame({"grp": name, "x": x}) for name, x in groups.items())
    df = spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
    assert collect_sorted(
        quantiles.compute_median_and_mad(df, ["grp"], "x"), "grp", "median", "mad"
    ) == sorted(
        (name, np.median(x), np.median(np.abs(x - np.median(x))))
        for name, x in groups.items()
    )
    entry_counts_df = (
        quantiles.compute_compact_frequencies(df, ["grp"], "x").groupBy("grp").count()
    )
    assert max(collect_sorted(entry_counts_df, "count")) < (4000,)


def test_correlations_match_pandas_with_nulls_constants_and_large_offsets(spark):
    rng = np.random.default_rng(4)
    noise = rng.normal(size=400)
    pdf = pd.DataFrame(
        {
            "a": noise,
            "far": 1e6 - noise + rng.normal(size=400),
            "flat": 0.1,
            "absent": np.nan,
        }
    ).mask(rng.random((400, 4)) < 0.3)
    df = create_literal_df(
        spark,
        pdf.replace({np.nan: None}).itertuples(index=False),
        ", ".join(f"{name} double" for name in pdf),
    )
    pairs = list(product(pdf, repeat=2))
    corr_matrix = pdf.corr().replace({np.nan: None})
    expected = (
        {"signal_a": x, "signal_b": y, "correlation": corr_matrix[x][y]}
        | {"n_pairs": (pdf[x] + pdf[y]).count()}
        for x, y in pairs
    )
    assert_same_rows(
        compute_pairwise_correlations(df.repartition(7), [], pairs), expected
    )
