import pytest
from lanetrust.operators import guardrail
from lanetrust.queries import dimensions
from lanetrust.session import create_literal_df
from tests.support.compare import records, collect_sorted
from tests.support.rows import read_table


def test_verdict_at_and_just_below_each_threshold(spark):
    cases = [
        (5000, 5, 25000, 25, 99 / 100, ""),
        (4999, 5, 25000, 25, 1.0, "few_rows;rows_ratio"),
        (5000, 4, 5000, 20, 1.0, "few_names"),
        (5000, 5, 25001, 26, 98 / 100, "names_ratio;rows_ratio;mapping"),
        (0, 0, 4999, 4, 1.0, "no_data;few_names;few_rows"),
    ]
    profile_df = create_literal_df(
        spark,
        cases,
        "n_rows int, n_names int, baseline_rows int, baseline_names int, mapping_after double, "
        "expected string",
    )
    for row in guardrail.with_verdict(profile_df).collect():
        assert (row.reasons, row.verdict) == (
            row.expected,
            "SKIP" if row.expected else "PASS",
        )
