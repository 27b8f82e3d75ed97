import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanetrust.llm import crowds, near_duplicates, queries
from lanetrust.llm.minhash import MinHash, compute_shingle_sets, compute_signatures
from lanetrust.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    build_star_edges,
)
from lanetrust.llm.tokens import mix64
from lanetrust.session import create_literal_df, materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows, run_sql, collect_sorted


def reference_groups(texts: list[str | None], shingle_size: int) -> list[tuple]:
    """Group near-duplicates by brute-force pairwise Jaccard similarity."""
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[start : start + shingle_size])
                for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
            }
        )
    groups = list(range(len(texts)))
    for first, second in combinations(range(len(texts)), 2):
        smaller, larger = sorted((shingle_sets[first], shingle_sets[second]), key=len)
        if smaller and 5 * len(smaller) >= 4 * len(larger):
            n_shared = len(smaller & larger)
            if 5 * n_shared >= 4 * (len(smaller) + len(larger) - n_shared):
                low, high = sorted((groups[first], groups[second]))
                groups = [low if group == high else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, n == group) for n, group in enumerate(groups)
    ]


@pytest.mark.parametrize(("shared", "own"), [(1, 1), (8, 1), (100, 50), (4000, 500)])
def test_signature_agreement_estimates_jaccard_similarity(shared, own):
    def estimate_similarity(seed: int) -> float:
        texts = [
            f"{make_text(shared, seed)} {make_text(own, (seed, side))}".encode()
            for side in "ab"
        ]
        first, second = compute_signatures(compute_shingle_sets(texts, 1), 256)
        return np.mean(first == second)

    assert np.mean([estimate_similarity(seed) for seed in range(30)]) == pytest.approx(
        shared / (shared + 2 * own), abs=0.025
    )


def test_signature_is_independent_of_batch_and_has_no_empty_bins():
    shingle_sets = compute_shingle_sets(
        [b"one", b"", make_text(40, 1).encode(), b"two words"], 2
    )
    batch_signatures = compute_signatures(shingle_sets, 512)
    for i in (0, 2, 3):
        assert (
            compute_signatures(shingle_sets[i : i + 1], 512)[0] == batch_signatures[i]
        ).all()
        assert set(batch_signatures[i]) <= set(shingle_sets[i])


def test_bucket_edges_form_single_star_graph(spark):
    members = [(bucket, n, 9 if n == 5 else 1) for bucket in (1, 2) for n in range(500)]
    edges = build_star_edges(
        create_literal_df(spark, members, "bucket long, doc_id long, company long")
    )
    assert collect_sorted(edges, "doc_id", "hub") == [
        (n, 5) for n in range(500) if n != 5
    ]


@pytest.mark.parametrize("cell_members", [2, crowds.CELL_MEMBERS])
def test_groups_match_brute_force_for_chains_clusters_and_edge_cases(
    spark, monkeypatch, cell_members
):
    monkeypatch.setattr(crowds, "CELL_MEMBERS", cell_members)
    monkeypatch.setattr(near_duplicates, "MAX_HUBS", 1000)
    rng = random.Random(3)

    def apply_random_edits(tokens: list[str], n_edits: int) -> list[str]:
        edited = list(tokens)
        for _ in range(n_edits):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randrange(3)] = words(
                rng.randrange(2), rng.randrange(5)
            )
        return edited

    chain = [words(80, "chain")]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 4))
    cluster = [
        apply_random_edits(words(60, "cloud"), rng.randrange(3, 9)) for _ in range(250)
    ]
    shared_prefix_cases = [
        words(40, "passage") + words(rng.randrange(4, 14), n) for n in range(60)
    ]
    threshold_cases = [
        words(9, "edge"),
        words(11, "edge"),
        words(14, "edge"),
        words(18, "edge"),
    ]
    long_doc = words(150_000, "long")
    texts = [
        " ".join(tokens)
        for tokens in (
            *chain,
            *cluster,
            *shared_prefix_cases,
            *threshold_cases,
            long_doc,
            apply_random_edits(long_doc, 99),
        )
    ]
    texts += [
        None,
        None,
        "",
        " ",
        "One",
        "oNE\n",
        "É",
        "é",
        "a b a b",
        "b a b",
        " ".join(long_doc[:100_000]),
    ]
    rng.shuffle(texts)
    result = group_near_duplicates(documents(spark, texts), MinHash(shingle_words=2))
    assert collect_sorted(result, *result.columns) == reference_groups(texts, 2)


def make_similar_forms(count: int) -> tuple[list[str], list[int]]:
    """Return synthetic 120-checkbox forms (Jaccard about 0.71) and their brute-force group IDs."""
    checkboxes = np.random.default_rng(count).integers(2, size=(count, 120))
    texts = [
        " ".join(
            f"s{k}_{checked} a{k} b{k} c{k} d{k} e{k}" for k, checked in enumerate(row)
        )
        for row in checkboxes
    ]
    groups = np.arange(count)
    signs = 2.0 * checkboxes - 1
    # Forms differing in at most 40 checkboxes share at least 640 of 720 shingles (Jaccard >= 0.8).
    for pair in np.argwhere(np.triu(signs @ signs.T >= 120 - 2 * 40, 1)):
        groups[groups == groups[pair].max()] = groups[pair].min()
    return [f"form {text}" for text in texts], groups.tolist()


def test_candidate_count_grows_at_most_linearly_for_similar_forms(spark, monkeypatch):
    def count_and_confirm(candidates, *args, confirm=near_duplicates._confirmed):
        candidates = materialize(candidates)
        candidate_counts.append(candidates.count())
        return confirm(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    for count in (1000, 4000):
        candidate_counts, (texts, expected) = [], make_similar_forms(count)
        result = group_near_duplicates(
            documents(spark, texts), MinHash(shingle_words=2)
        )
        assert collect_sorted(result, "doc_id", "component_id") == list(
            enumerate(expected)
        )
        n_star_edges, n_bridge_edges = candidate_counts
        assert n_star_edges < MinHash.bands * count and n_bridge_edges < 2 * count


def test_splitting_large_bucket_into_cells_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(crowds, "CELL_MEMBERS", 16)
    monkeypatch.setattr(near_duplicates, "MAX_HUBS", 0)
    # Make the extra ordering hashes uninformative so the first split separates similar forms.
    monkeypatch.setattr(crowds, "_ORDER_BINS", 0)
    texts, expected = make_similar_forms(500)
    result = group_near_duplicates(documents(spark, texts), MinHash(shingle_words=2))
    assert len(set(expected)) < 490
    assert collect_sorted(result, "doc_id", "component_id") == list(enumerate(expected))


def test_cells_cover_all_cross_component_pairs_with_bounded_replication(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "CELL_MEMBERS", 8)
    components_by_bucket = {
        1: [0, 1, 1, *[2] * 400, 3, 4],
        2: list(range(21)),
        3: [5] * 30,
    }
    rows = [
        (n, component_id, bucket)
        for bucket, ids in components_by_bucket.items()
        for n, component_id in enumerate(ids)
    ]
    members = create_literal_df(
        spark, rows, "doc_id long, component_id long, bucket long"
    )
    replicated = crowds.replicate_to_cells(members.selectExpr("*", "bucket AS origin"))
    cells = defaultdict(list)
    for cell, *member in collect_sorted(
        replicated, "bucket", "doc_id", "component_id", "origin"
    ):
        cells[cell].append(tuple(member))
    covered_pairs = {
        pair for cell in cells.values() for pair in combinations(sorted(cell), 2)
    }
    assert covered_pairs >= {
        (a, b) for a, b in combinations(rows, 2) if a[2] == b[2] and a[1] != b[1]
    }
    assert max(map(len, cells.values())) == 8
    replica_counts = Counter(member[2] for cell in cells.values() for member in cell)
    assert (
        replica_counts[1] < 5 * len(components_by_bucket[1]) and not replica_counts[3]
    )


@given(
    *[st.sets(st.integers(0, 200), min_size=1)] * 2,
    st.integers(0, 400),
    st.integers(1, 100),
)
def test_parity_sketch_filter_has_no_false_negatives(
    left, right, n_shared, threshold_percent
):
    sets = [members | {*range(1000, 1000 + n_shared)} for members in (left, right)]
    sketches = [
        crowds.parity_sketch(mix64(np.array([*members], np.uint64))) for members in sets
    ]
    sizes = np.array([*map(len, sets)])
    candidates = crowds.find_candidate_pairs(
        np.arange(2), sizes, sketches, threshold_percent
    ).tolist()
    assert candidates == [[0, 1]] or 100 * len(
        sets[0] & sets[1]
    ) < threshold_percent * len(sets[0] | sets[1])


def test_sample_groups_match_reference_sql(spark, sample):
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, sample)
    assert_same_rows(queries.near_duplicate_groups(spark, sample), expected)


def test_deduplicates_with_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = make_text(100, 1)
    rows = [
        *[(5, text)] * 3,
        (7, f"{text} more"),
        (None, text),
        (8, None),
        (9, None),
        (6, text),
    ]
    docs = create_literal_df(
        spark, [(*row, None, None) for row in rows], DOCUMENTS_SCHEMA
    )
    docs = with_conflicting_columns(docs, "kept", "component_id", "fingerprint", "hub")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, 5, 8, 9)
    ]


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
