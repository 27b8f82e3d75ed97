import random
import re
from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanetrust.llm import collocations, queries
from lanetrust.llm.collocations import find_collocations, get_top_collocations
from lanetrust.llm.pair_tiles import GAP, Grid
from lanetrust.llm.phrase_counts import PhraseCountConfig
from lanetrust.session import create_literal_df
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support.compare import assert_same_rows, run_sql, collect_sorted

SMALL_BATCH_CONFIG = PhraseCountConfig(
    5,
    5,
    stream_tokens=1,
    block_tokens=9000,
    shard_pairs=900,
    broadcast_pairs=50,
    tile_side=4,
)


def reference_collocations(
    texts: list[tuple], min_count: int, max_words: int
) -> list[dict]:
    ngram_counts, token_counts = Counter(), Counter()
    for lang, text in texts:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            token_counts[lang] += len(words)
            for size in range(1, max_words + 1):
                ngram_counts.update(
                    (lang, words[i : i + size]) for i in range(len(words) - size + 1)
                )
    candidates = {
        key: count
        for key, count in ngram_counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start, end in combinations(range(len(words) + 1), 2)
        if end - start < len(words)
        and 100 * count >= 80 * ngram_counts[lang, words[start:end]]
    }
    rows = []
    for lang, words in candidates.keys() - subsumed:
        count = ngram_counts[lang, words]
        split_counts = [
            (ngram_counts[lang, words[:i]], ngram_counts[lang, words[i:]])
            for i in range(1, len(words))
        ]
        left, right = min(split_counts, key=lambda pair: 2_000_000 * count // sum(pair))
        stats = dict(
            a=count,
            l=left,
            r=right,
            n=token_counts[lang],
            score=2_000_000 * count // (left + right),
        )
        rows.append(dict(lang=lang, phrase=" ".join(words), **stats))
    return rows


@given(
    st.lists(st.integers(GAP, 3) | st.integers(GAP, 40)), st.sampled_from([1, 2, 4, 64])
)
def test_dense_and_sparse_tile_counts_match_counter(token_ids, tile_side):
    grid = Grid(41, tile_side)
    starts, pairs = grid.neighbours(np.array(token_ids, np.int64))
    expected = Counter(pair for pair in pairwise(token_ids) if GAP not in pair)
    distinct_pairs, counts = grid.count(pairs)
    assert sorted(counts) == sorted(expected.values())
    pair_counts = grid.look_up(pairs, distinct_pairs, counts)
    assert pair_counts.tolist() == [
        expected[token_ids[i], token_ids[i + 1]] for i in starts
    ]
    assert sorted(grid.count(pairs, pair_counts)[1]) == sorted(counts**2)


def test_ids_beyond_32_bits_round_trip_through_tile_addresses(spark):
    grid = Grid(10**11, 256)
    token_ids = np.array([10**11 - 1, 5, 2**33 + 7])
    addresses = zip(
        *(part.tolist() for part in grid.neighbours(token_ids)[1]), strict=True
    )
    pairs_df = create_literal_df(spark, addresses, "tile long, cell int").withColumns(
        grid.ids()
    )
    assert collect_sorted(pairs_df, "left", "right") == [
        (5, 2**33 + 7),
        (10**11 - 1, 5),
    ]


@pytest.mark.parametrize(
    "counting", [SMALL_BATCH_CONFIG, PhraseCountConfig(3, 2, stream_tokens=1)]
)
def test_collocations_match_reference_implementation(spark, counting):
    rng = random.Random(3)
    vocabulary = [
        *"a a a a b b B c Ä ä e f".split(" "),
        "New York City",
        "new york",
        "ad hoc",
    ]
    vocabulary += [f"rare{i}" for i in range(8)]
    separators = [" "] * 20 + ["\t", "  ", ". ", ",", "\r\n", "?!", "\x0b"]

    def make_random_text() -> str:
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators)
            for _ in range(rng.randrange(40))
        )

    texts = [
        (rng.choice(["en", "de", "und", "", None]), make_random_text())
        for _ in range(1200)
    ]
    texts += [("en", None), (None, ""), *texts[:50]]
    docs_df = create_literal_df(spark, texts, "lang string, text string").repartition(2)
    expected = reference_collocations(texts, counting.min_count, counting.max_words)
    assert max(len(row["phrase"].split(" ")) for row in expected) == counting.max_words
    assert_same_rows(find_collocations(docs_df, counting), expected)


def test_handles_long_text_ties_and_conflicting_columns(spark):
    texts = ["la " * 400_000, *["Zu zweit; ab cd. up\tto", None] * 30, "ab, to, " * 10]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "n", "id", "word", "block", "phrase"
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    top_df = get_top_collocations(find_collocations(docs_df), 3)
    assert collect_sorted(top_df, *top_df.columns) == [
        ("und", 1, "zu zweit", 30, 30, 30, 400_200, 1_000_000),
        ("und", 2, "la la la la", 399_997, 400_000, 399_998, 400_200, 999_994),
        ("und", 3, "ab cd", 30, 40, 30, 400_200, 857_142),
    ]
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 9 * 10**18
    counts = [
        (
            large_count - 1,
            [large_count, large_count - 1],
            [large_count - 1, large_count],
        )
    ]
    counts_df = create_literal_df(
        spark, counts, "a long, heads array<long>, tails array<long>"
    )
    assert (
        counts_df.selectExpr(f"{collocations._MIN_SCORE_SPLIT}.score").first()[0]
        == 999_999
    )


@pytest.mark.parametrize("texts", [[], [None, "", "rare words"], ["alone."] * 30])
def test_corpus_without_frequent_pairs_has_no_collocations(spark, texts):
    assert get_top_collocations(find_collocations(documents(spark, texts)), 5).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(queries.STRONGEST_COLLOCATIONS_SQL, sample)
    assert expected.num_rows > 100
    assert_same_rows(queries.strongest_collocations(spark, sample), expected)
