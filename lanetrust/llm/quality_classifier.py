"""Quality classifier: a small neural network on pooled word vectors, with calibrated probabilities.

The word vectors are learned from the whole corpus and need no labels. The network has one hidden
layer and is trained on a bounded sample of labelled texts. A fifth of the sample is held out to
calibrate the probabilities by temperature scaling (Guo et al., "On Calibration of Modern Neural
Networks", 2017). Scoring requires no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrust.llm.frames import share
from lanetrust.llm.tokens import map_text_chunks
from lanetrust.llm.word_vectors import WordVectors, fit_word_vectors
from lanetrust.operators.ranking import first_per_group

_CALIBRATION_FOLDS = 5
_TEMPERATURES = np.geomspace(1 / 32, 32, 401)
# Adam's decay rates for the first and second moments of the gradient.
_ADAM_BETAS = 0.9, 0.999


@dataclass(frozen=True)
class TrainingConfig:
    max_examples: int = 20_000
    """Maximum number of labels to broadcast and pooled vectors to collect to the driver."""
    hidden_units: int = 32
    steps: int = 1500
    batch_size: int = 256
    learning_rate: float = 0.01
    penalty: float = 10.0
    """L2 regularization strength, relative to the loss summed over all examples."""
    seed: int = 0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with one ReLU hidden layer and a single linear output."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.hidden, self.hidden_bias, self.output, self.output_bias]

    def _activations(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden + self.hidden_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._activations(features) @ self.output + self.output_bias

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, weight_decay: float
    ) -> list[np.ndarray]:
        """Return per-parameter gradients of the mean log loss plus ``weight_decay * ||W||^2 / 2``."""
        activations = self._activations(features)
        output_delta = (
            _sigmoid(activations @ self.output + self.output_bias) - labels
        ) / len(labels)
        hidden_delta = np.outer(output_delta, self.output) * (activations > 0)
        return [
            features.T @ hidden_delta + weight_decay * self.hidden,
            hidden_delta.sum(axis=0),
            activations.T @ output_delta + weight_decay * self.output,
            output_delta.sum(keepdims=True),
        ]


def fit_network(
    features: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> Network:
    """Train with Adam on standardized features and return a network that accepts raw features."""
    rng = np.random.default_rng(config.seed)
    n_hidden = config.hidden_units
    n_rows, n_features = features.shape
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, n_hidden))
    network = Network(
        hidden_weights, np.zeros(n_hidden), np.zeros(n_hidden), np.zeros(1)
    )
    if not n_rows:
        return network

    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-3)
    standardized = (features - mean) / scale
    weight_decay = min(config.penalty / n_rows, 0.03)
    moments = [np.zeros((2, *parameter.shape)) for parameter in network.parameters]
    for step in range(1, config.steps + 1):
        batch_indices = rng.integers(n_rows, size=config.batch_size)
        gradients = network.gradients(
            standardized[batch_indices], labels[batch_indices], weight_decay
        )
        step_size = config.learning_rate * (1 - step / config.steps)
        step_size *= (1 - _ADAM_BETAS[1] ** step) ** 0.5 / (1 - _ADAM_BETAS[0] ** step)
        for parameter, gradient, (exp_avg, exp_avg_sq) in zip(
            network.parameters, gradients, moments
        ):
            exp_avg += (1 - _ADAM_BETAS[0]) * (gradient - exp_avg)
            exp_avg_sq += (1 - _ADAM_BETAS[1]) * (gradient**2 - exp_avg_sq)
            parameter -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    hidden_weights = network.hidden / scale[:, None]
    return replace(
        network,
        hidden=hidden_weights,
        hidden_bias=network.hidden_bias - mean @ hidden_weights,
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if either class is missing.

    Uses Platt's smoothed targets instead of 0 and 1, so that a small, perfectly classified sample
    does not produce overconfident scores.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if not (n_positive and n_negative):
        return 1.0
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled_logits) - targets * scaled_logits).sum(axis=1)
    return float(_TEMPERATURES[losses.argmin()])


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network
    temperature: float

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        features = self.vectors.pool(texts)
        return _sigmoid(
            self.network.logits(features) / self.temperature
        ) * features.any(axis=1)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, vectors: WordVectors, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pooled vectors, labels and text hashes for a seeded sample of document ids."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").cast("int").isin(0, 1)
    )
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(F.min(F.col("quality").cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(config.seed)), "doc_id")
        .limit(config.max_examples)
    )
    broadcast_vectors = share(docs.sparkSession, vectors)

    def embed_texts(texts: list[bytes]) -> pa.Array:
        features = broadcast_vectors.value.pool(texts).astype(np.float32)
        return pa.array(map(np.ndarray.tobytes, features), pa.binary())

    featurized = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .withColumn("features", map_text_chunks(embed_texts, "binary", F.col("text")))
        .select("doc_id", "label", "features", F.xxhash64("text").alias("lot"))
    )
    examples = first_per_group(featurized, ["doc_id"], ["lot"]).drop("doc_id").toArrow()
    examples = examples.sort_by([("lot", "ascending"), ("label", "ascending")])
    features = np.frombuffer(b"".join(examples["features"].to_pylist()), np.float32)
    features = features.reshape(-1, vectors.n_features).astype(np.float64)
    has_words = features.any(axis=1)
    return (
        features[has_words],
        examples["label"].to_numpy()[has_words],
        examples["lot"].to_numpy()[has_words],
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    vectors: WordVectors | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model to predict ``quality`` from ``text`` alone, joining ``labels`` on ``doc_id``.

    By default the word vectors are learned from all ``docs``. A label is ignored if it is not 0 or
    1, has a null id or no matching document, or its text is null or blank. Duplicate ids count once,
    with the lowest label. Identical texts always fall on the same side of the train/holdout split.
    With no examples, every non-blank text scores 0.5. No other columns are read.
    """
    vectors = vectors or fit_word_vectors(docs)
    features, targets, text_hashes = _sample_training_examples(
        docs, labels, vectors, config
    )
    is_holdout = text_hashes % _CALIBRATION_FOLDS == 0
    network = fit_network(features[~is_holdout], targets[~is_holdout], config)
    temperature = fit_temperature(
        network.logits(features[is_holdout]), targets[is_holdout]
    )
    return QualityModel(vectors, network, temperature)


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    The full ``text`` is scored without truncation; null or blank text scores 0. Rows are scored
    independently, so duplicate rows get identical results and empty input gives empty output. Other
    columns pass through, including nulls; existing ``score`` and ``predicted`` columns are
    overwritten.
    """
    broadcast_model = share(docs.sparkSession, model)
    score = map_text_chunks(
        lambda texts: pa.array(broadcast_model.value.probabilities(texts).round(9)),
        "double",
        F.col("text"),
    )
    scored = docs.withColumn("score", score)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
