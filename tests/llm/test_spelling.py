import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lanetrust.llm.spelling import (
    SpellingConfig,
    group_variants,
    extract_word_occurrences,
)
from lanetrust.llm.tries import PIVOT_LENGTH, with_trie_paths
from lanetrust.session import create_literal_df
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_sorted


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_spelling_rows(counts: dict[str, int]) -> list[dict]:
    vocab = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    rows = {}
    for word, n in vocab.items():
        neighbours = [other for other in vocab if is_one_edit_apart(word, other)]
        best = min(neighbours, key=lambda other: (-vocab[other], other), default=None)
        form = best if best and vocab[best] >= 2 * n else None
        rows[word] = dict(
            word=word, form=form, n=n, n_near=len(neighbours), form_n=vocab.get(form)
        )
    for row in rows.values():
        row["root"] = row["word"]
        while form := rows[row["root"]]["form"]:
            row["root"] = form
    return list(rows.values())


def make_word_occurrences(spark, counts: dict):
    counts_df = create_literal_df(spark, counts.items(), "word string, n int")
    return counts_df.select(F.explode(F.array_repeat("word", "n")).alias("word"))


def make_similar_words(seed: int) -> set[str]:
    """Generate words from a small alphabet so most have neighbours; some share a long prefix."""
    rng = random.Random(seed)
    prefixes = ["", "", "a" * (PIVOT_LENGTH + 3)]
    suffixes = (
        rng.choices("abé𝄞", [8, 6, 1, 1], k=rng.randint(3, 8)) for _ in range(700)
    )
    return {rng.choice(prefixes) + "".join(suffix) for suffix in suffixes}


@pytest.mark.parametrize("range_words", [7, 100_000])
def test_variants_match_brute_force_reference(spark, range_words):
    rng = random.Random(1)
    counts = {
        word: rng.choice([1, 3, 3, 5, 6, 12, 24, 50])
        for word in sorted(make_similar_words(1))
    }
    expected = reference_spelling_rows(counts)
    assert sum(row["form"] not in (None, row["root"]) for row in expected) > 20
    variants_df = group_variants(
        make_word_occurrences(spark, counts), SpellingConfig(range_words=range_words)
    )
    assert_same_rows(variants_df, expected)


def test_trie_nodes_uniquely_identify_prefixes_across_ranges(spark):
    words = sorted(make_similar_words(2))
    words_df = create_literal_df(spark, [(word,) for word in words], "word string")
    trie_rows = collect_sorted(
        with_trie_paths(words_df, F.col("word"), "path", 40), "place", "word", "path"
    )
    assert [word for _, word, _ in trie_rows] == words
    prefix_nodes = {
        (word[:depth], node)
        for _, word, path in trie_rows
        for depth, node in enumerate(path)
    }
    assert (
        len(prefix_nodes)
        == len(dict(prefix_nodes))
        == len(set(dict(prefix_nodes).values()))
    )
    prefix_counts = Counter(
        word[:depth] for word in words for depth in range(len(word) + 1)
    )
    assert all(
        len(path) > len(word) or prefix_counts[word[: len(path)]] == 1
        for _, word, path in trie_rows
    )


def test_handles_variant_chains_ties_and_doubled_letters(spark):
    counts = {
        "letter": 24,
        "leter": 12,
        "later": 6,
        "lacer": 3,
        "petter": 24,
        "fetter": 12,
    }
    assert collect_sorted(
        group_variants(make_word_occurrences(spark, counts)),
        "word",
        "form",
        "root",
        "n_near",
    ) == [
        ("fetter", "letter", "letter", 2),
        ("lacer", "later", "letter", 1),
        ("later", "leter", "letter", 2),
        ("leter", "letter", "letter", 2),
        ("letter", None, "letter", 3),
        ("petter", None, "petter", 2),
    ]


def test_handles_edge_case_texts_and_very_long_words(spark):
    long_word = "xy" * 50_000
    texts = [
        None,
        "",
        *["ÉCOLE École,écoles"] * 2,
        f"{long_word} " * 6,
        f"{long_word[1:]} " * 3,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "word", "n", "place", "root"
    )
    words_df = extract_word_occurrences(docs_df).unionByName(
        create_literal_df(spark, [[None]], "word string"), True
    )
    assert collect_sorted(group_variants(words_df), "word", "form", "n", "n_near") == [
        (long_word, None, 6, 1),
        (long_word[1:], long_word, 3, 1),
        ("École", None, 4, 0),
    ]


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    empty_df = group_variants(extract_word_occurrences(documents(spark, [])))
    assert (
        empty_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and empty_df.isEmpty()
    )
    with pytest.raises(ValueError, match="more frequent"):
        SpellingConfig(min_ratio=1)
