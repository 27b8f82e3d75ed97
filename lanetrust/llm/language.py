"""Two-stage language identification: predict the family, then the language within it.

Each stage is a one-vs-one ensemble of linear support vector machines (SVMs). An SVM trained only
on Spanish and Portuguese, for example, can focus on the features that distinguish the two.
Features are hashed byte n-grams of the full lowercased text.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanetrust.llm.frames import share, with_struct_fields
from lanetrust.llm.tokens import map_text_chunks, to_struct_array
from lanetrust.session import create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_WEIGHTS = 1 << 25
"""Together with ``MAX_LANGUAGES``, limits how much data is collected and broadcast."""

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_LONGEST_GRAM = 4
_ONLY_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_STEEPNESS = 4.0
"""Sigmoid scale for SVM scores: 0.98 on the margin and 0.5 on the decision boundary."""


@dataclass(frozen=True)
class TrainingConfig:
    max_examples: int = 1000
    """Maximum number of labelled texts per class in each SVM. Applies only to training."""
    dimensions: int = 4096
    cost: float = 1.0
    epochs: int = 15
    seed: int = 0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of classes in ``choices``, in ``combinations`` order.

    A positive margin is a vote for the first class of the pair.
    """

    choices: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-voted class index and a confidence based on its lowest margin.

        Ties are broken by higher confidence, then by class order.
        """
        votes = np.zeros((len(self.choices), len(features)))
        min_margins = np.full(votes.shape, np.inf)
        pairs = combinations(range(len(self.choices)), 2)
        for (first, second), margins in zip(
            pairs, self.weights @ features.T, strict=True
        ):
            votes[first] += margins >= 0
            votes[second] += margins < 0
            min_margins[first] = np.minimum(min_margins[first], margins)
            min_margins[second] = np.minimum(min_margins[second], -margins)
        confidence = (1 + np.tanh(_STEEPNESS * min_margins / 2)) / 2
        predictions = (votes + confidence / 2).argmax(axis=0)
        return predictions, confidence[predictions, np.arange(len(features))]


@dataclass(frozen=True)
class LanguageModel:
    families: OneVsOneClassifier
    languages: tuple[OneVsOneClassifier, ...]
    """One language classifier for each family in ``families.choices``."""

    def predict(self, texts: list[bytes]) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            features = _extract_features(texts, self.families.weights.shape[1])
            family_ids, family_confidence = self.families.decide(features)
            non_empty = np.fromiter(map(bool, texts), bool, len(texts))
            for family_id, classifier in enumerate(self.languages):
                mask = non_empty & (family_ids == family_id)
                language_ids, language_confidence = classifier.decide(features[mask])
                labels[mask] = np.array(classifier.choices, object)[language_ids]
                scores[mask] = family_confidence[mask] * language_confidence
        return to_struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)


def _extract_features(texts: list[bytes], dimensions: int) -> np.ndarray:
    """Return a unit vector per text: the square roots of its relative hashed n-gram frequencies."""
    lowercased = (text.decode(errors="replace").lower().encode() for text in texts)
    normalized = [
        b" %b " % b" ".join(text.translate(_ONLY_LETTERS).split())
        for text in lowercased
    ]
    data = np.frombuffer(b"".join(normalized), np.uint8)
    lengths = np.fromiter(map(len, normalized), np.int64, len(texts))
    row_offsets = np.repeat(np.arange(len(texts)) * dimensions, lengths)
    counts = np.zeros(len(texts) * dimensions, np.float32)
    ngrams = data.astype(np.uint32)
    for shift in range(1, _LONGEST_GRAM):
        ngrams = ngrams[:-1] << 8 | data[shift:]
        buckets = (ngrams * np.uint32(0x9E3779B1)).astype(np.int64) * dimensions >> 32
        flat_indices = (row_offsets[shift:] + buckets)[
            row_offsets[shift:] == row_offsets[:-shift]
        ]
        counts += np.bincount(flat_indices, minlength=len(counts))
    counts = counts.reshape(len(texts), dimensions)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _extract_packed_features(dimensions: int, texts: list[bytes]) -> pa.Array:
    vectors = _extract_features(texts, dimensions).astype(np.float16)
    return pa.array([vector.tobytes() for vector in vectors], pa.binary())


def fit_svm(
    features: np.ndarray, labels: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Fit a class-balanced linear SVM with squared hinge loss and return its weights.

    Labels are +1 or -1. Uses the dual coordinate descent method of Hsieh et al. (2008).
    """
    class_sizes = np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    regularization = class_sizes / (training.cost * len(labels))
    hessian_diag = np.einsum("ij,ij->i", features, features) + regularization
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(training.seed)
    for _ in range(training.epochs):
        for i in rng.permutation(len(labels)):
            gradient = (
                labels[i] * (features[i] @ weights) - 1 + regularization[i] * duals[i]
            )
            step = max(-duals[i], -gradient / hessian_diag[i])
            if step:
                duals[i] += step
                weights += float(step * labels[i]) * features[i]
    return weights


def has_letter() -> Column:
    """Check whether ``text`` contains at least one Unicode letter."""
    return F.col("text").rlike(r"\p{L}")


def _sample_training_examples(
    labelled_df: DataFrame, text_counts: Mapping[str, int], training: TrainingConfig
) -> DataFrame:
    """Return features and a one-based rank for a seeded sample of each language's distinct texts.

    Each language is downsampled to about twice the target size before any shuffle or ranking.
    """
    fractions = [
        (lang, 2 * training.max_examples / count) for lang, count in text_counts.items()
    ]
    fractions_df = create_literal_df(
        labelled_df.sparkSession, fractions, "lang string, share double"
    )
    sample_key = F.xxhash64("text", F.lit(training.seed)) / 2.0**64 + 0.5
    features = map_text_chunks(
        partial(_extract_packed_features, training.dimensions), "binary", F.col("text")
    )
    return (
        labelled_df.join(F.broadcast(fractions_df), "lang")
        .filter(sample_key <= F.col("share"))
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy(sample_key))
        )
        .filter(F.col("rank") <= training.max_examples)
        .select("lang", "rank", features.alias("features"))
    )


def _fit_pairwise_svms(
    examples_df: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    training: TrainingConfig,
) -> np.ndarray:
    """Fit one SVM per class pair, each in its own task, and return one row of weights per SVM."""
    assignments = [
        (svm_id, lang, sign, max(training.max_examples // len(class_langs), 1))
        for svm_id, pair in enumerate(class_pairs)
        for sign, class_langs in zip((1, -1), pair)
        for lang in class_langs
    ]
    assignments_df = create_literal_df(
        examples_df.sparkSession,
        assignments,
        "machine int, lang string, sign int, n int",
    )

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("lang", "ascending"), ("rank", "ascending")])
        flat_features = np.frombuffer(
            b"".join(group["features"].to_pylist()), np.float16
        )
        features = flat_features.reshape(len(group), -1).astype(np.float32)
        svm_weights = fit_svm(features, group["sign"].to_numpy(), training)
        return pa.table(
            {"machine": group["machine"][:1], "weights": [svm_weights.tobytes()]}
        )

    training_df = examples_df.join(F.broadcast(assignments_df), "lang").filter(
        F.col("rank") <= F.col("n")
    )
    weights_df = training_df.groupBy("machine").applyInArrow(
        fit_group, "machine int, weights binary"
    )
    weights = np.zeros((len(class_pairs), training.dimensions), np.float32)
    for svm_id, packed_weights in weights_df.collect():
        weights[svm_id] = np.frombuffer(packed_weights, np.float32)
    return weights


def fit_language_model(
    labelled_df: DataFrame,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, using a sample limited by ``training``.

    No other column is read. Rows with a null language or no letters are ignored, and duplicate
    texts count once. Empty input produces a model with no languages.

    One SVM is needed for each pair of families and each pair of languages within a family.
    ``MAX_WEIGHTS`` allows 8192 SVMs of the default size, enough for 128 families or 128 unlisted
    languages. Raises ValueError if this limit or ``MAX_LANGUAGES`` is exceeded.
    """
    valid_df = labelled_df.select("lang", "text").filter(
        F.col("lang").isNotNull() & has_letter()
    )
    text_counts_df = valid_df.groupBy("lang").agg(F.approx_count_distinct("text"))
    text_counts = dict(text_counts_df.take(MAX_LANGUAGES + 1))

    family_by_lang = {
        lang: family for family, langs in families.items() for lang in langs
    }
    langs_by_family = defaultdict(list)
    for lang in sorted(text_counts):
        langs_by_family[family_by_lang.get(lang, lang)].append(lang)
    class_maps = [
        langs_by_family,
        *({lang: [lang] for lang in langs} for langs in langs_by_family.values()),
    ]
    pairs_by_classifier = [
        list(combinations(classes.values(), 2)) for classes in class_maps
    ]
    all_pairs = [pair for pairs in pairs_by_classifier for pair in pairs]
    if (
        len(text_counts) > MAX_LANGUAGES
        or len(all_pairs) * training.dimensions > MAX_WEIGHTS
    ):
        raise ValueError(
            "too many languages for one model; clean the labels or name more families"
        )

    weights = _fit_pairwise_svms(
        _sample_training_examples(valid_df, text_counts, training), all_pairs, training
    )
    weight_blocks = np.split(
        weights, np.cumsum([len(pairs) for pairs in pairs_by_classifier])[:-1]
    )
    family_classifier, *lang_classifiers = (
        OneVsOneClassifier(tuple(classes), block)
        for classes, block in zip(class_maps, weight_blocks, strict=True)
    )
    return LanguageModel(family_classifier, tuple(lang_classifiers))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the first family and language in language code order. Rows are
    classified independently, so duplicates get identical results and empty input gives empty
    output. Existing ``lang_pred`` and ``score`` columns are replaced; all others are preserved.
    """
    broadcast_model = share(docs.sparkSession, model)
    prediction = map_text_chunks(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        F.when(has_letter(), F.col("text")),
    )
    return with_struct_fields(docs, prediction)
