"""URL filtering with allow and block rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of host and path. Features, scores
and rules are all Spark expressions, so classification needs no Python worker and no shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetrust.llm.frames import with_struct_fields

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlTrainingConfig:
    max_examples: int = 20_000
    """Maximum number of labelled URLs to train on. Does not limit inference."""
    buckets: int = 1 << 14
    penalty: float = 1e-4
    steps: int = 500


@dataclass(frozen=True)
class UrlModel:
    weights: np.ndarray
    bias: float

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = F.lit(self.weights)
        margin = F.aggregate(
            _extract_features(host, path, len(self.weights)),
            F.array(F.lit(0.0), F.lit(0.0)),
            lambda acc, bucket: F.array(acc[0] + weights[bucket], acc[1] + 1),
            lambda acc: self.bias + acc[0] / F.sqrt(F.greatest(acc[1], F.lit(1))),
        )
        return 1 / (1 + F.exp(-margin))


def _with_host_and_path(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def _extract_features(host: Column, path: Column, n_buckets: int) -> Column:
    """Return the distinct hash buckets of a URL's n-grams, hashing host and path separately."""

    def hash_ngrams(namespace: str, text: Column) -> Column:
        padded = F.concat(
            F.lit("^"), F.translate(text, _UPPER, _UPPER.lower()), F.lit("$")
        )
        ngrams = (
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"))
            for n in NGRAM_SIZES
        )
        return F.transform(
            F.concat(*ngrams),
            lambda ngram: F.pmod(F.hash(F.lit(namespace), ngram), F.lit(n_buckets)),
        )

    return F.array_distinct(
        F.concat(hash_ngrams("host", host), hash_ngrams("path", path))
    )


def _fit_logistic_regression(
    features: list[list[int]], labels: np.ndarray, config: UrlTrainingConfig
) -> UrlModel:
    """Minimise the L2-regularised log loss by gradient descent with Nesterov momentum.

    The bias is the last weight. Each row's squared norm is at most 2, bounding curvature by 0.5.
    """
    rows = np.repeat(
        np.arange(len(features)), [len(buckets) + 1 for buckets in features]
    )
    columns = np.concatenate([[*buckets, config.buckets] for buckets in features])
    scales = np.array([max(len(buckets), 1) ** -0.5 for buckets in features])
    values = np.where(columns < config.buckets, scales[rows], 1)
    weights = lookahead = np.zeros(config.buckets + 1)
    for step in range(config.steps):
        errors = (
            1 + np.tanh(np.bincount(rows, values * lookahead[columns]) / 2)
        ) / 2 - labels
        gradient = np.bincount(columns, values * errors[rows]) / len(features)
        new_weights = lookahead - (gradient + config.penalty * lookahead) / (
            0.5 + config.penalty
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return UrlModel(weights[:-1], float(weights[-1]))


def fit_url_model(
    labelled_urls: DataFrame, config: UrlTrainingConfig = UrlTrainingConfig()
) -> UrlModel:
    """Train a model to predict the boolean ``blocked`` from ``url``.

    Training uses a deterministic sample capped by ``config``. Rows with a null in either column are
    dropped and duplicates are removed. With no examples, every URL scores 0.5 and none is blocked.
    """
    examples = (
        labelled_urls.select("url", F.col("blocked").cast("boolean"))
        .dropna()
        .distinct()
    )
    sample = examples.orderBy(F.xxhash64("url"), "url", "blocked").limit(
        config.max_examples
    )
    features = _extract_features(F.col("host"), F.col("path"), config.buckets)
    rows = _with_host_and_path(sample).select(features, "blocked").collect()
    if not rows:
        return UrlModel(np.zeros(config.buckets), 0.0)
    buckets, labels = zip(*rows)
    return _fit_logistic_regression(list(buckets), np.array(labels, float), config)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[Rule] = (),
    threshold: float = 0.7,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL
    is blocked when the model's ``block_probability`` (also added) exceeds ``threshold``. The
    default threshold is well above 0.5, the score of a URL unlike any training example.

    A URL that is null or lacks ``://`` gets an empty host and path and falls back to the model.
    URLs are not truncated. Rows are classified independently, so duplicates get identical results
    and empty input yields empty output. Other columns pass through, except that those with the same
    name as an added column are overwritten.
    """
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )

    def build_decision(rule_name: str | None, verdict: Column | str) -> Column:
        return F.struct(
            F.lit(rule_name).cast("string").alias("rule"),
            F.lit(verdict).alias("verdict"),
        )

    rule_decisions = [
        F.when(rule.fits(host, path), build_decision(rule.name, rule.verdict))
        for rule in sorted_rules
    ]
    scored = _with_host_and_path(pages).withColumn(
        "block_probability", model.block_probability(host, path)
    )
    return with_struct_fields(
        scored, F.coalesce(*rule_decisions, build_decision(None, model_verdict))
    )
