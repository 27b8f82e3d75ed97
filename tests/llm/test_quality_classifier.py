import random
import re

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from lanetrust.llm import queries
from lanetrust.llm.quality_classifier import (
    Network,
    TrainingConfig,
    _sample_training_examples,
    classify_quality,
    fit_network,
    fit_quality_model,
    fit_temperature,
)
from lanetrust.llm.word_vectors import (
    RandomIndexing,
    WordVectors,
    compute_context_sums,
    fit_word_vectors,
)
from lanetrust.session import create_literal_df
from tests.llm.corpus import (
    documents,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support.compare import records, collect_sorted

LABELS_SCHEMA = "doc_id long, quality int"
SMALL_INDEXING = RandomIndexing(rows=1009, dimensions=24)
TEXTS = ["The cat, the CAT!! naïve cat", None, "", "alone", "a b a b a", "a b a b a"]


def hashes(text: str | None) -> np.ndarray:
    tokens = re.findall(r"[^\W_]+|[^\w\s]+", text or "")
    return np.array([xxh3_64_intdigest(token.encode()) for token in tokens], np.uint64)


def test_context_sums_match_reference_regardless_of_partitioning(spark):
    expected = np.zeros((SMALL_INDEXING.rows, SMALL_INDEXING.dimensions), np.int64)
    for tokens in map(hashes, TEXTS):
        for position, token in enumerate(tokens):
            for offset in (-2, -1, 1, 2):
                if 0 <= position + offset < len(tokens):
                    for dimension, sign in SMALL_INDEXING.index_entries(
                        tokens[[position + offset]], offset
                    ):
                        expected[int(token) % SMALL_INDEXING.rows, dimension[0]] += sign
    assert expected.any()
    for n_partitions in (1, 5):
        sums = compute_context_sums(
            documents(spark, TEXTS).repartition(n_partitions), SMALL_INDEXING
        )
        assert np.array_equal(sums, expected)


def test_words_with_same_context_have_similar_vectors(spark):
    texts = [f"we feed the {pet} every day" for pet in ("cat", "dog")] + [
        "they pay tax in May"
    ]
    embeddings = fit_word_vectors(documents(spark, texts), SMALL_INDEXING).table
    cat, dog, tax = embeddings[hashes("cat dog tax") % SMALL_INDEXING.rows]
    assert cat @ dog == pytest.approx(1) and cat @ tax < 0.6


def test_pooling_computes_mean_and_std_over_all_tokens():
    vectors = WordVectors(
        np.random.default_rng(1).normal(size=(101, 6)).astype(np.float32)
    )
    pooled = vectors.pool([(text or "").encode() for text in TEXTS])
    for text, features in zip(TEXTS, pooled, strict=True):
        indices = hashes(text) % 101
        embeddings = vectors.table[indices] if text else np.zeros((1, 6))
        log_count, log_distinct_count = np.log1p([len(indices), len(set(indices))])
        count_features = (
            log_count,
            log_count - log_distinct_count,
            sum((indices == index).mean() ** 2 for index in set(indices)) ** 0.5,
        )
        assert features == pytest.approx(
            [*embeddings.mean(axis=0), *embeddings.std(axis=0), *count_features],
            abs=1e-3,
        )


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(2)
    network = Network(*(rng.normal(size=shape) for shape in ((3, 4), 4, 4, 1)))
    features = rng.normal(size=(9, 3))
    labels = rng.integers(2, size=9)

    def compute_loss() -> float:
        logits = network.logits(features)
        squared_weights = (network.hidden**2, network.output**2)
        return (np.logaddexp(0, logits) - labels * logits).mean() + 0.05 * sum(
            map(np.sum, squared_weights)
        )

    for parameter, gradient in zip(
        network.parameters, network.gradients(features, labels, 0.1)
    ):
        for index in np.ndindex(parameter.shape):
            baseline_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_hidden_layer_learns_xor():
    features = np.random.default_rng(3).normal(50, 5, (3000, 2))
    labels = ((features[:, 0] > 50) ^ (features[:, 1] > 50)).astype(int)
    network = fit_network(features[:2000], labels[:2000], TrainingConfig())
    assert ((network.logits(features[2000:]) > 0) == labels[2000:]).mean() > 0.93


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(4)
    calibrated_logits = rng.normal(0, 2, 5000)
    labels = (rng.random(5000) < 1 / (1 + np.exp(-calibrated_logits))).astype(int)
    assert fit_temperature(3 * calibrated_logits, labels) == pytest.approx(3, rel=0.1)
    assert (
        fit_temperature(calibrated_logits, np.ones(5000))
        == fit_temperature(calibrated_logits[:0], labels[:0])
        == 1
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample, "labels")
    }
    rows = records(queries.quality_probabilities(spark, sample))
    assert len(rows) == len(read_sample_rows(sample, "documents"))
    assert all(row["predicted"] == (0.3 <= row["score"] <= 1) for row in rows)
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    true_labels = np.array([labels[row["doc_id"]] for row in held_out])
    scores = np.array([row["score"] for row in held_out])
    assert ((scores >= 0.3) == true_labels).mean() >= 0.95 > true_labels.mean()
    assert abs(scores.mean() - true_labels.mean()) < 0.05


def test_handles_edge_case_documents_and_labels(spark):
    # Synthetic prose from a small vocabulary, plus uppercased copies with exclamation marks.
    rng, vocabulary = random.Random(5), words(40, 5)
    good_texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(20, 900))) for _ in range(40)
    ]
    bad_texts = [text.upper().replace(" ", "!! ") for text in good_texts]
    edge_case_texts = [
        None,
        "",
        " \n",
        good_texts[0],
        f"{' '.join(good_texts)} " * 20,
        f"{' '.join(bad_texts)} " * 20,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*good_texts, *bad_texts, *edge_case_texts]),
        "score",
        "predicted",
        "lot",
    )
    label_rows = [(doc_id, int(doc_id < 40)) for doc_id in range(80)]
    label_rows += [(79, 1), (None, 1), (0, None), (1, 7), (80, 1), (999, 0)]
    labels = create_literal_df(spark, label_rows, LABELS_SCHEMA)
    docs = docs.union(docs.filter("doc_id = 3"))
    vectors = fit_word_vectors(docs, SMALL_INDEXING)
    assert (
        sorted(_sample_training_examples(docs, labels, vectors, TrainingConfig())[1])
        == [0] * 40 + [1] * 40
    )
    assert (
        8
        <= len(
            _sample_training_examples(
                docs, labels, vectors, TrainingConfig(max_examples=10)
            )[1]
        )
        <= 10
    )

    predictions = classify_quality(docs, fit_quality_model(docs, labels, vectors))
    assert predictions.columns == docs.columns
    rows = collect_sorted(predictions, "doc_id", "predicted", "score", "lot")
    assert [row[1] for row in rows] == [1] * 41 + [0] * 40 + [0, 0, 0, 1, 1, 0]
    assert [row[2:] for row in rows[81:85]] == [(0, "mine")] * 3 + [rows[0][2:]]


def test_handles_empty_training_set(spark):
    empty_docs = documents(spark, [])
    model = fit_quality_model(empty_docs, create_literal_df(spark, [], LABELS_SCHEMA))
    assert classify_quality(empty_docs, model).isEmpty()
    predictions = classify_quality(documents(spark, ["text", None]), model)
    assert collect_sorted(predictions, "score") == [(0,), (0.5,)]
