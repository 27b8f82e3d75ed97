"""Tests for language identification. The toy languages are synthetic but use real language codes."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from lanetrust.llm import language, queries
from lanetrust.llm.language import (
    TrainingConfig,
    OneVsOneClassifier,
    fit_language_model,
    fit_svm,
    identify_languages,
)
from lanetrust.session import create_literal_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, with_conflicting_columns
from tests.support.compare import collect_sorted

SYLLABLES = {
    "es": "la do ra mi te ción",
    "pt": "la do ra mi te ção",
    "it": "la do ra mi te zione",
    "de": "ge ver en ung sch keit",
    "nl": "ge ver en ung ij heid",
    "el": "κα λη με ρα σο πι",
}


def make_language_text(lang: str, n_words: int, seed: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


def make_corpus(spark, seeds: range, extra_rows: list = ()):
    rows = [
        (seed, make_language_text(lang, 25, seed), lang, None)
        for lang in SYLLABLES
        for seed in seeds
    ]
    return create_literal_df(spark, [*rows, *extra_rows], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    duplicate_rows = [(None, make_language_text("es", 3, 0), "es", None)] * 500
    invalid_rows = [
        (1, None, "xx", None),
        (2, "123", "yy", None),
        (3, "words", None, None),
    ]
    return fit_language_model(
        make_corpus(spark, range(60), duplicate_rows + invalid_rows),
        training=TrainingConfig(max_examples=45),
    )


def test_each_language_family_has_its_own_classifier(model):
    assert model.families.choices == ("germanic", "el", "romance")
    assert [classifier.choices for classifier in model.languages] == [
        ("de", "nl"),
        ("el",),
        ("es", "it", "pt"),
    ]
    assert [
        len(classifier.weights) for classifier in (model.families, *model.languages)
    ] == [3, 1, 0, 3]


def test_distinguishes_related_languages_on_unseen_texts(spark, model):
    predictions = collect_sorted(
        identify_languages(make_corpus(spark, range(100, 130)), model),
        "lang",
        "lang_pred",
        "score",
    )
    assert all(
        lang == predicted and 0.5 < score <= 1 for lang, predicted, score in predictions
    )


def test_accuracy_on_held_out_sample_documents(spark, sample):
    docs = queries.read_table(spark, sample, "documents")
    predictions = (
        queries.document_languages(spark, sample)
        .join(docs, "doc_id")
        .filter("held_out")
    )
    pairs = collect_sorted(predictions, "lang", "lang_pred")
    assert (
        len(pairs) > 200
        and np.mean([lang == predicted for lang, predicted in pairs]) > 0.99
    )


def test_handles_non_alphabetic_uppercase_and_long_texts(spark, model):
    long_text = (
        f"{make_language_text('de', 2000, 1)} {make_language_text('it', 150_000, 1)}"
    )
    texts = [None, "", "12 + 3 €…😀", make_language_text("el", 9, 1).upper(), long_text]
    predictions = collect_sorted(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1] for row in predictions] == ["und", "und", "und", "el", "it"]
    assert [row[2] for row in predictions[:3]] == [0, 0, 0]


def test_svm_converges_to_optimum():
    rng = np.random.default_rng(1)
    features = (rng.normal(size=(40, 5)) / 3).astype(np.float32)
    labels = np.resize([1, -1], 40)
    weights = fit_svm(features, labels, TrainingConfig(epochs=200))
    gradient = weights - 2 * features.T @ (
        labels * np.maximum(1 - labels * (features @ weights), 0)
    )
    assert np.abs(gradient).max() < 1e-4


def test_tie_resolves_to_first_class():
    class_indices, confidences = OneVsOneClassifier(
        ("a", "b", "c"), np.zeros((3, 2))
    ).decide(np.ones((1, 2)))
    assert (class_indices[0], confidences[0]) == (0, 0.5)


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark, model):
    empty_docs = documents(spark, [])
    duplicate_docs = with_conflicting_columns(
        documents(spark, [make_language_text("nl", 30, 1)] * 2),
        "lang_pred",
        "score",
        "lang",
    )
    assert (
        collect_sorted(identify_languages(duplicate_docs, model), "lang_pred", "lang")
        == [("nl", "mine")] * 2
    )
    assert (
        collect_sorted(
            identify_languages(duplicate_docs, fit_language_model(empty_docs)),
            "lang_pred",
        )
        == [("und",)] * 2
    )
    assert (
        collect_sorted(
            identify_languages(duplicate_docs, fit_language_model(duplicate_docs)),
            "lang_pred",
            "score",
        )
        == [("mine", 1)] * 2
    )
    assert identify_languages(empty_docs, model).isEmpty()


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 5)
    with pytest.raises(ValueError, match="too many languages"):
        fit_language_model(make_corpus(spark, range(1)))


def reference_features(text: str, dimensions: int) -> np.ndarray:
    normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} ".encode()
    counts = np.zeros(dimensions)
    for ngram_size in (2, 3, 4):
        for start in range(len(normalized) - ngram_size + 1):
            hashed = (
                int.from_bytes(normalized[start : start + ngram_size])
                * 0x9E3779B1
                % 2**32
            )
            counts[hashed * dimensions // 2**32] += 1
    return np.sqrt(counts / counts.sum())


def reference_vote(
    classifier: OneVsOneClassifier, features: np.ndarray
) -> tuple[str, float]:
    margins = {label: [np.inf] for label in classifier.choices}
    for (first, second), weights in zip(
        combinations(classifier.choices, 2), classifier.weights, strict=True
    ):
        margins[first].append(weights @ features)
        margins[second].append(-weights @ features)
    scores = {
        label: (sum(margin > 0 for margin in values), min(values))
        for label, values in margins.items()
    }
    best_label = max(scores, key=scores.get)
    return best_label, 1 / (1 + np.exp(-4 * scores[best_label][1]))


def test_predictions_match_reference_features_and_two_stage_vote(spark, model):
    language_pairs = combinations(SYLLABLES, 2)
    texts = [
        f"{make_language_text(primary, 3, 1).upper()}, 12 {make_language_text(secondary, 2, 2)}!"
        for primary, secondary in language_pairs
    ]
    predictions = collect_sorted(
        identify_languages(documents(spark, texts), model), "text", "lang_pred", "score"
    )
    for text, predicted, score in predictions:
        features = reference_features(text, TrainingConfig.dimensions)
        family, family_confidence = reference_vote(model.families, features)
        lang, lang_confidence = reference_vote(
            model.languages[model.families.choices.index(family)], features
        )
        assert (predicted, score) == (
            lang,
            pytest.approx(family_confidence * lang_confidence, abs=1e-4),
        )
