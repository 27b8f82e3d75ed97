"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import random
import re
import unicodedata
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanetrust.llm import decontamination, queries
from lanetrust.llm.decontamination import (
    TilingConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    greedy_tiles,
)
from lanetrust.session import create_literal_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import records, collect_sorted


def reference_tiles(item: list, doc: list, min_tile: int) -> list[tuple]:
    """Compute greedy string tiling by brute force, trying every pair of offsets for each tile."""

    def match_length(item_start: int, doc_start: int) -> int:
        pairs = enumerate(zip([*item[item_start:], None], [*doc[doc_start:], None]))
        return next(
            i
            for i, (item_token, doc_token) in pairs
            if item_token is None or item_token != doc_token
        )

    item, doc, tiles = list(item), list(doc), []
    while item and doc:
        offsets = (
            (item_start, doc_start)
            for item_start in range(len(item))
            for doc_start in range(len(doc))
        )
        item_start, doc_start = max(offsets, key=lambda pair: match_length(*pair))
        if (size := match_length(item_start, doc_start)) < min_tile:
            break
        item[item_start : item_start + size] = doc[doc_start : doc_start + size] = [
            None
        ] * size
        tiles.append((item_start, doc_start, size))
    return tiles


def benchmark(spark, texts):
    return create_literal_df(spark, enumerate(texts), "item_id long, text string")


@given(*[st.lists(st.integers(-1, 1), max_size=25)] * 2, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, doc, min_tile):
    assert greedy_tiles(item, doc, min_tile) == reference_tiles(item, doc, min_tile)


@pytest.mark.parametrize("filter_bits", [64, 1 << 20])
def test_join_finds_all_pairs_regardless_of_bitmap_saturation(spark, filter_bits):
    rng = random.Random(5)
    items = [rng.choices("abcd", k=rng.randrange(1, 14)) for _ in range(15)]
    docs = [rng.choices("abcde", k=rng.randrange(30)) for _ in range(40)]
    expected = {}
    for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items)):
        tiles = [(0, 0, len(item))] if doc == item else reference_tiles(item, doc, 3)
        if 10 * sum(length for *_, length in tiles) >= 6 * len(item):
            expected[doc_id, item_id] = sorted(tiles)
    input_dfs = documents(spark, map(" ".join, docs)), benchmark(
        spark, map(" ".join, items)
    )
    leaks = find_leaks(*input_dfs, TilingConfig(3, 60, filter_bits)).collect()
    assert len(expected) > 20
    assert {
        (leak.doc_id, leak.item_id): list(map(tuple, leak.tiles)) for leak in leaks
    } == expected


def test_flags_reordered_and_reformatted_passages_but_not_boilerplate(spark):
    boilerplate, first, second, third = (make_text(8, seed) for seed in "sabc")
    items = [
        f"{boilerplate} {first} {second} {third}",
        *(f"{boilerplate} {make_text(24, n)}" for n in range(5)),
    ]
    texts = [
        f"{third.upper()}! {make_text(50, 'x')} ({first.replace(' ', ',\n')}) {second}",
        f"{boilerplate} {make_text(50, 'x')}",
        f"{first} {first} {first} {first}",
        " ".join(reversed(items[0].split())),
        f"{make_text(200_000, 'y')} {first} {second}",
    ]
    flagged_rows = records(
        flag_contaminated(documents(spark, texts), benchmark(spark, items)).orderBy(
            "doc_id"
        )
    )
    assert [
        (row["contaminated"], row["coverage"], row["item_id"]) for row in flagged_rows
    ] == [
        (True, 0.75, 0),
        *[(False, 0, None)] * 3,
        (True, 0.5, 0),
    ]
    assert flagged_rows[4]["tiles"] == [
        {"item_start": 8, "doc_start": 200_000, "length": 16}
    ]


def test_matches_short_items_cjk_text_and_unicode_variants(spark):
    chinese = "小明有五个苹果，他吃了两个，又买了三个，请问现在还有几个苹果？"
    original = (
        "it's Tom's dog that won't eat Ann's café cake, so who'll find it? I don't"
    )
    items = ["who wrote this play", chinese, original, "Yes."]
    variant = original.replace("'", "’").replace(", ", "—").replace("fi", "ﬁ")
    texts = [
        f"{make_text(9, 1)} Who wrote this play? {make_text(9, 2)}",
        f"题目{chinese.replace('，', ' ')}答案是六个",
        unicodedata.normalize("NFD", variant).replace("dog", "d\N{SOFT HYPHEN}og"),
        "yes",
        "Yes, who wrote this fine play",
    ]
    flagged_df = flag_contaminated(documents(spark, texts), benchmark(spark, items))
    assert collect_sorted(flagged_df, "doc_id", "item_id", "coverage") == [
        *((i, i, 1) for i in range(4)),
        (4, None, 0),
    ]


def test_full_benchmark_dump_is_tiled_per_item(spark, monkeypatch):
    def tile_with_length_check(item, doc, min_tile, original_fn=greedy_tiles):
        if len(doc) > len(item) + 1:
            raise AssertionError("a pair was given words of other items")
        return original_fn(item, doc, min_tile)

    monkeypatch.setattr(decontamination, "greedy_tiles", tile_with_length_check)
    items = [make_text(30, seed) for seed in range(5000)]
    leaks = find_leaks(
        documents(spark, [" ".join(items)]), benchmark(spark, items)
    ).collect()
    assert sorted((leak.item_id, *map(tuple, leak.tiles)) for leak in leaks) == [
        (item_id, (0, 30 * item_id, 30)) for item_id in range(5000)
    ]


def test_flags_sample_documents_containing_benchmark_items(spark, sample):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [normalize(row["text"]) for row in read_sample_rows(sample, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_sample_rows(sample, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        collect_sorted(
            queries.benchmark_contamination(spark, sample), "doc_id", "contaminated"
        )
        == expected
    )


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    item = make_text(10, 1)
    rows = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "far too short"),
        (4, "far too short"),
    ]
    docs_df = create_literal_df(
        spark, [(*row, None, None) for row in rows], DOCUMENTS_SCHEMA
    )
    docs_df = with_conflicting_columns(docs_df, "words", "item_id", "coverage")
    items = [(9, item), (7, item), (7, item), (8, None), (None, "too short")]
    items = with_conflicting_columns(
        create_literal_df(spark, items, "item_id long, text string"), "doc_id", "seeds"
    )
    assert collect_sorted(
        flag_contaminated(docs_df, items), "doc_id", "n_items", "item_id"
    ) == [
        (None, 2, 7),
        *[(1, 2, 7)] * 2,
        *[(doc_id, 0, None) for doc_id in (2, 3, 4, 4)],
    ]
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df, "doc_id", "coverage") == [
        (doc_id, "mine") for doc_id in (2, 3, 4, 4)
    ]


def test_handles_empty_inputs(spark):
    text = make_text(10, 1)
    assert flag_contaminated(documents(spark, []), benchmark(spark, [text])).isEmpty()
    assert (
        drop_contaminated(documents(spark, [text]), benchmark(spark, [])).count() == 1
    )
