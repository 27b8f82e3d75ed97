"""Tests for URL classification, using synthetic URLs."""

import math
from itertools import product

import pytest

from lanetrust.llm.url_filter import (
    Rule,
    UrlTrainingConfig,
    fit_url_model,
    classify_urls,
)
from lanetrust.session import create_literal_df
from tests.llm.corpus import with_conflicting_columns, words
from tests.support.compare import collect_sorted

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(seed: str) -> list[tuple[str, bool]]:
    """Generate URLs labelled as blocked or allowed based on a keyword in the host or path."""
    rows = []
    for name, (blocked, allowed) in product(
        words(30, seed), [("casino", "news"), ("pills", "wiki")]
    ):
        rows += [
            (f"http://{name}-{blocked}.test/a", True),
            (f"http://{name}.test/{blocked}/1", True),
        ]
        rows += [
            (f"http://{name}-{allowed}.test/a", False),
            (f"http://{name}.test/{allowed}/1", False),
        ]
    return rows


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, True), ("http://a.test/", None), ("", False)]
    return fit_url_model(
        create_literal_df(
            spark, make_labelled_urls("train") + edge_cases * 2, LABELLED_URLS_SCHEMA
        )
    )


def pages(spark, urls):
    return create_literal_df(spark, enumerate(urls), "page_id long, url string")


def test_classifies_held_out_urls_correctly(spark, model):
    classified_df = classify_urls(
        create_literal_df(spark, make_labelled_urls("held out"), LABELLED_URLS_SCHEMA),
        model,
    )
    assert set(collect_sorted(classified_df, "blocked", "verdict")) == {
        (False, "allow"),
        (True, "block"),
    }


def test_parses_host_and_path(spark, model):
    cases = {
        "HTTP://WWW.Täst.TEST/A/b?c=/d#e": ("www.täst.test", "/A/b"),
        "x://Ä.test:80?q://other/p": ("Ä.test:80", ""),
        "://#/p": ("", ""),
        "a/b://c/d\ne://f": ("c", "/d\ne://f"),
        "no scheme/path": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    actual = collect_sorted(
        classify_urls(pages(spark, cases), model), "page_id", "host", "path", "verdict"
    )
    assert [row[1:3] for row in actual] == list(cases.values())
    assert {row[3] for row in actual} == {"allow"}


def test_longest_matching_rule_overrides_model_and_blocks_on_tie(spark, model):
    rules = [
        Rule("allow", "test"),
        Rule("block", "a.test", "/x"),
        Rule("allow", "test", "/xyz"),
    ]
    cases = {
        "http://casino.test/pills": ("test/", "allow"),
        "http://news.a.test/x1": ("a.test/x", "block"),
        "http://a.test/xyz": ("a.test/x", "block"),
        "http://nota.test/x": ("test/", "allow"),
        "http://news.test": (None, "allow"),
        "http://pills-casino.contest/casino": (None, "block"),
    }
    actual = collect_sorted(
        classify_urls(pages(spark, cases), model, rules), "page_id", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_long_urls_are_scored_without_truncation(spark, model):
    urls = [f"http://a.test/{'z' * 200_000}/{word}/1" for word in ("wiki", "casino")]
    (_, allowed_url_score), (_, blocked_url_score) = collect_sorted(
        classify_urls(pages(spark, urls), model), "page_id", "block_probability"
    )
    assert allowed_url_score < 0.5 < blocked_url_score


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark, model):
    untrained_model = fit_url_model(
        create_literal_df(spark, [], LABELLED_URLS_SCHEMA), UrlTrainingConfig(buckets=8)
    )
    duplicates_df = with_conflicting_columns(
        pages(spark, ["http://casino.test/"] * 2), "HOST", "rule", "verdict"
    )
    classified_df = classify_urls(duplicates_df, untrained_model)
    assert (
        collect_sorted(classified_df, "host", "rule", "verdict", "Fields")
        == [("casino.test", None, "allow", "mine")] * 2
    )
    assert classify_urls(pages(spark, []), model).isEmpty()


def test_classification_plan_has_no_python_udf_or_shuffle(spark, model, sample, capsys):
    classify_urls(spark.read.parquet(f"{sample}/pages.parquet"), model).drop(
        "html"
    ).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange", "html")
    )


def test_probabilities_match_reference_sum_over_distinct_ngrams(spark, model):
    url_parts = {
        "https://WIN.casino-casino.test/Pills/é?q=news": (
            "win.casino-casino.test",
            "/pills/é",
        ),
        "ftp://a": ("a", ""),
        "no address": ("", ""),
    }
    expected = {}
    for url, (host, path) in url_parts.items():
        ngrams = [
            (part, text[start : start + size])
            for part, text in (("host", f"^{host}$"), ("path", f"^{path}$"))
            for size in (3, 4, 5)
            for start in range(len(text) - size + 1)
        ]
        hashes_df = create_literal_df(
            spark, ngrams, "part string, gram string"
        ).selectExpr("hash(*)")
        buckets = list({value % len(model.weights) for (value,) in hashes_df.collect()})
        margin = model.bias + model.weights[buckets].sum() / math.sqrt(
            len(buckets) or 1
        )
        expected[url] = 1 / (1 + math.exp(-margin))
    classified_df = classify_urls(pages(spark, url_parts), model)
    assert dict(
        collect_sorted(classified_df, "url", "block_probability")
    ) == pytest.approx(expected)
