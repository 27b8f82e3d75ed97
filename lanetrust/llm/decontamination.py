"""Detect benchmark items in training documents, even when their passages are reordered.

Greedy string tiling (Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin
Matching", 1993) covers an item with the longest non-overlapping word sequences it shares with a
document. A document is contaminated if its tiles meet the coverage threshold for any item.

Tiling is expensive, so it runs only on candidate pairs from a join on seeds (word n-grams of the
minimum tile length). A fixed-size bitmap filters out nearly all corpus seeds before the join, and
documents are reduced to their remaining seeds and positions. Each pair is tiled using only its own
item's seeds, so even for a page quoting a whole benchmark, cost is proportional to the quoted text.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanetrust.llm.frames import (
    join_lookup,
    share,
    with_struct_fields,
    with_group_aggregates,
    exclude_ids,
)
from lanetrust.llm.tokens import (
    ALPHANUMERIC_WORDS,
    Tokens,
    to_hash_lists,
    map_text_chunks,
    to_struct_array,
)
from lanetrust.session import materialize

_BASE, _PRIME = 1_000_003, (1 << 61) - 1
_TILES = "array<struct<item_start: long, doc_start: long, length: long>>"
_BEYOND_LATIN = re.compile("[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
_INVISIBLE = regex.compile(r"\p{Cf}+")
_NO_WORD = regex.compile(r"[^\p{L}\p{M}\p{N}]+")
# Scripts that are written without spaces between words.
_UNSPACED = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)


@dataclass(frozen=True)
class TilingConfig:
    min_tile: int = 5
    """Minimum number of consecutive words in a match."""
    min_percent: int = 50
    """Minimum percentage of an item's words that tiles must cover."""
    filter_bits: int = 1 << 26
    """Bitmap size. A saturated bitmap lets more seeds into the join but does not affect results."""
    min_quotation: int = 3
    """Items with fewer words often occur by chance, so they must match an entire document."""


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def _iter_rolling_hashes(
    words: list[int | None], width: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every window of ``width`` unmarked words."""
    base_power = pow(_BASE, width, _PRIME)
    hash_value = run_length = 0
    for pos, word in enumerate(words):
        if word is None:
            hash_value = run_length = 0
            continue
        run_length += 1
        outgoing_term = words[pos - width] * base_power if run_length > width else 0
        hash_value = (hash_value * _BASE + word - outgoing_term) % _PRIME
        if run_length >= width:
            yield pos - width + 1, hash_value


def _find_maximal_matches(
    item: list[int | None], doc: list[int | None], width: int
) -> list[Tile]:
    """Find all matches of at least ``width`` unmarked words that cannot be extended either way."""

    def words_match(item_pos: int, doc_pos: int) -> bool:
        in_bounds = 0 <= item_pos < len(item) and 0 <= doc_pos < len(doc)
        return (
            in_bounds and item[item_pos] is not None and item[item_pos] == doc[doc_pos]
        )

    starts_by_hash = defaultdict(list)
    for item_pos, hash_value in _iter_rolling_hashes(item, width):
        starts_by_hash[hash_value].append(item_pos)
    matches = []
    for doc_pos, hash_value in (
        _iter_rolling_hashes(doc, width) if starts_by_hash else ()
    ):
        for item_pos in starts_by_hash.get(hash_value, ()):
            if not words_match(item_pos - 1, doc_pos - 1):
                length = 0
                while words_match(item_pos + length, doc_pos + length):
                    length += 1
                matches.append(Tile(item_pos, doc_pos, length))
    return [match for match in matches if match.length >= width]


def greedy_tiles(
    item: Sequence[int], doc: Sequence[int | None], min_tile: int
) -> list[Tile]:
    """Repeatedly mark the longest match as a tile, breaking ties by item, then document position.

    ``None`` denotes a marked word. Matches from one scan are reused until a tile overlaps a match
    whose remainder could be the longest; the unmarked words are then rescanned.
    """
    item, doc, tiles = list(item), list(doc), []
    while matches := _find_maximal_matches(item, doc, min_tile):
        occluded_length = 0
        for tile in sorted(matches, key=lambda match: (-match.length, match)):
            if tile.length < occluded_length:
                break
            item_span = slice(tile.item_start, tile.item_start + tile.length)
            doc_span = slice(tile.doc_start, tile.doc_start + tile.length)
            if None in item[item_span] or None in doc[doc_span]:
                occluded_length = tile.length
            else:
                item[item_span] = doc[doc_span] = [None] * tile.length
                tiles.append(tile)
    return tiles


def _normalize_text(text: bytes) -> bytes:
    """Normalize text to lowercase NFKC with only ASCII characters as word separators."""
    decoded = text.decode(errors="replace")
    if _BEYOND_LATIN.search(decoded):
        normalized = unicodedata.normalize("NFKC", _INVISIBLE.sub("", decoded))
        decoded = _UNSPACED.sub(r" \g<0> ", _NO_WORD.sub(" ", normalized))
    return decoded.lower().encode()


def _compute_seeds(
    words: Tokens, widths: Collection[int], min_quotation: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of all n-grams, sorted by position.

    N-grams shorter than ``min_quotation`` are kept only if they span an entire text.
    """
    ngrams = []
    for width in widths:
        starts, seeds = words.ngrams(width)
        eligible = (
            slice(None)
            if width >= min_quotation
            else words.counts[words.owners[starts]] == width
        )
        ngrams.append((starts[eligible], seeds[eligible]))
    starts, seeds = map(np.concatenate, zip(*ngrams, strict=True))
    order = np.argsort(starts, kind="stable")
    return starts[order], seeds[order]


def _extract_item_seeds(min_tile: int, texts: list[bytes]) -> pa.Array:
    """Return each text's seeds and word hashes. A text shorter than a tile forms a single seed."""
    words = Tokens(list(map(_normalize_text, texts)), ALPHANUMERIC_WORDS)
    starts, seeds = _compute_seeds(words, range(1, min_tile + 1), min_tile)
    return to_struct_array(
        seeds=to_hash_lists(seeds, words.tally(starts)),
        words=to_hash_lists(words.hashes, words.counts),
    )


def _extract_document_seeds(
    widths: Collection[int], min_quotation: int, bitmap: np.ndarray, texts: list[bytes]
) -> pa.Array:
    """Return each text's bitmap-filtered seeds, their positions and the most words they can cover."""
    words = Tokens(list(map(_normalize_text, texts)), ALPHANUMERIC_WORDS)
    starts, seeds = _compute_seeds(words, widths, min_quotation)
    in_bitmap = (bitmap[(seeds >> 6) % len(bitmap)] >> (seeds & 63) & 1).astype(bool)
    starts = starts[in_bitmap]
    seeds = seeds[in_bitmap]
    covered_lengths = np.minimum(np.diff(starts, append=words.offsets[-1]), max(widths))
    return to_struct_array(
        seeds=to_hash_lists(seeds, words.tally(starts)),
        places=to_hash_lists(
            starts - words.offsets[words.owners[starts]], words.tally(starts)
        ),
        most_covered=words.tally(starts, covered_lengths).astype(np.int64),
    )


def _materialize_seeded_rows(
    rows: DataFrame, key: str, extract_seeds, columns: str
) -> DataFrame:
    """Extract seeds and materialize the distinct rows that have any, with a unique id in ``key``."""
    seed_struct = map_text_chunks(
        extract_seeds, f"seeds array<long>, {columns}", F.col("text")
    )
    deduplicated = (
        with_struct_fields(rows, seed_struct)
        .drop("text")
        .filter(F.size("seeds") > 0)
        .distinct()
    )
    return materialize(deduplicated.withColumn(key, F.monotonically_increasing_id()))


def _build_seed_bitmap(items: DataFrame, n_bits: int) -> np.ndarray:
    bitmap = np.zeros(max(n_bits // 64, 1), np.int64)
    bitmasks = (
        items.select(F.explode("seeds").alias("seed"))
        .groupBy((F.shiftrightunsigned("seed", 6) % len(bitmap)).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(seed & 63))")).alias("bits"))
        .toArrow()
    )
    bitmap[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _select_filter_seeds(items: DataFrame, config: TilingConfig) -> DataFrame:
    """Select seeds for each item such that any document it contaminates contains at least one.

    This is prefix filtering: an item's most common seeds, such as those from a boilerplate
    instruction, are dropped while their combined coverage stays below the threshold. It loses no
    matches and prevents common phrases from joining every document to every item.
    """
    seeds = items.select(
        "item",
        F.size("words").alias("size"),
        F.posexplode("seeds").alias("start", "seed"),
    )
    with_counts = with_group_aggregates(
        seeds, "seed", F.count("*").alias("uses"), spread_by="item"
    )
    word_pos = F.explode(F.sequence("start", F.col("start") + config.min_tile - 1))
    frequency_order = (F.desc("uses"), "seed", "start")
    word_window = Window.partitionBy("item", "word").orderBy(*frequency_order)
    running_coverage = F.count_if("is_new").over(
        Window.partitionBy("item").orderBy(*frequency_order)
    )
    return (
        with_counts.repartition("item")
        .withColumn("word", word_pos)
        .withColumn("is_new", F.row_number().over(word_window) == 1)
        .withColumn("covered", running_coverage)
        .filter(
            100 * F.col("covered") >= config.min_percent * F.col("size").cast("long")
        )
        .select("seed", "item")
        .distinct()
    )


def _compute_tiles(min_tile: int) -> Column:
    """Compute the tiles of ``item_words`` in a document from the shared seeds in ``matches``."""

    def tile_pair(item: list[int], matches: list[dict]) -> list[Tile]:
        width = min(min_tile, len(item))
        words_by_pos = {
            match["place"] + offset: item[match["start"] + offset]
            for match in matches
            for offset in range(width)
        }
        positions = sorted({*words_by_pos, *(pos + 1 for pos in words_by_pos)})
        tiles = greedy_tiles(item, list(map(words_by_pos.get, positions)), width)
        return sorted(
            tile._replace(doc_start=positions[tile.doc_start]) for tile in tiles
        )

    def tile_pairs(items: pa.Array, matches: pa.Array) -> pa.Array:
        pairs = (
            [scalar.as_py() for scalar in row]
            for row in zip(items, matches, strict=True)
        )
        arrow_type = pa.list_(
            pa.struct([(field, pa.int64()) for field in Tile._fields])
        )
        return pa.array([tile_pair(*pair) for pair in pairs], arrow_type)

    return F.arrow_udf(tile_pairs, _TILES).asNondeterministic()("item_words", "matches")


def _find_seed_matches(
    excerpts: DataFrame, items: DataFrame, config: TilingConfig
) -> DataFrame:
    """Return the item and document positions of the shared seeds for each candidate pair."""
    n_seeds = F.size("seeds").cast("long")
    filter_seeds = materialize(_select_filter_seeds(items, config))
    seed_col = F.explode(F.array_distinct("seeds")).alias("seed")
    doc_seeds = excerpts.select("excerpt", "doc_id", "most_covered", seed_col)
    candidates = (
        join_lookup(doc_seeds, filter_seeds, F.col("seed"), spread_by=["excerpt"])
        .drop("seed")
        .distinct()
    )

    item_seeds = items.select(
        "item", "seeds", F.size("words").cast("long").alias("size")
    )
    candidate_seeds = (
        join_lookup(
            candidates,
            item_seeds,
            F.col("item"),
            spread_by=["excerpt"],
            payload_bytes=8 * n_seeds,
        )
        .filter(100 * F.col("most_covered") >= config.min_percent * F.col("size"))
        .select(
            "excerpt", "doc_id", "item", F.posexplode("seeds").alias("start", "seed")
        )
        .groupBy("excerpt", "doc_id", "item", "seed")
        .agg(F.min("start").alias("start"))
    )
    doc_positions = excerpts.selectExpr(
        "excerpt", "inline(arrays_zip(seeds, places)) AS (seed, place)"
    )
    return (
        candidate_seeds.join(doc_positions.hint("merge"), ["excerpt", "seed"])
        .groupBy("excerpt", "doc_id", "item")
        .agg(F.collect_list(F.struct("start", "place")).alias("matches"))
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return each ``doc_id`` and ``item_id`` pair whose ``tiles`` meet the ``coverage`` threshold.

    Words are runs of letters and digits in any script, indexed from 0. Matching ignores case,
    punctuation and Unicode normalization form. In scripts without spaces, each character is a word.
    An item shorter than the minimum tile length must match in full as a single tile.

    Texts are never truncated. Null texts and texts without words match nothing, and the result is
    empty if either input is. Ids only label the output, so they may be null or non-unique;
    duplicate rows count once. Only the two id columns and ``text`` are read.
    """
    item_texts = benchmark.select("item_id", "text")
    items = _materialize_seeded_rows(
        item_texts,
        "item",
        partial(_extract_item_seeds, config.min_tile),
        "words array<long>",
    )
    bitmap = share(docs.sparkSession, _build_seed_bitmap(items, config.filter_bits))
    short_lengths = (
        items.filter(F.size("words") < config.min_tile)
        .select(F.size("words"))
        .distinct()
    )
    widths = [config.min_tile, *(width for (width,) in short_lengths.collect())]
    min_quotation = min(config.min_quotation, config.min_tile)
    excerpts = _materialize_seeded_rows(
        docs.select("doc_id", "text"),
        "excerpt",
        lambda texts: _extract_document_seeds(
            widths, min_quotation, bitmap.value, texts
        ),
        "places array<long>, most_covered long",
    )

    pairs = _find_seed_matches(excerpts, items, config)
    item_words = items.select("item", "item_id", F.col("words").alias("item_words"))
    n_words = F.size("item_words").cast("long")
    n_covered = F.expr("aggregate(tiles.length, 0L, (total, length) -> total + length)")
    return (
        join_lookup(
            pairs,
            item_words,
            F.col("item"),
            spread_by=["excerpt"],
            payload_bytes=8 * n_words,
        )
        .withColumn("tiles", _compute_tiles(config.min_tile))
        .filter(100 * n_covered >= config.min_percent * n_words)
        .select("doc_id", "item_id", (n_covered / n_words).alias("coverage"), "tiles")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the number of matched items.

    ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with ties
    broken by lowest id. Clean documents have coverage 0 and a null item. Rows with the same id,
    including null, get the same result. Other edge cases are handled as in ``find_leaks``.
    """
    leak = F.struct((-F.col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    leaks_by_doc = find_leaks(docs, benchmark, config).groupBy(
        F.col("doc_id").alias("leaky_id")
    )
    top_leaks = materialize(
        leaks_by_doc.agg(F.count("*").alias("n_items"), F.min(leak).alias("leak"))
    )
    joined = docs.select("doc_id").join(
        top_leaks, F.col("doc_id").eqNullSafe(top_leaks.leaky_id), "left"
    )
    return joined.select(
        "doc_id",
        F.col("leak").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("leak.coverage", F.lit(0.0)).alias("coverage"),
        "leak.item_id",
        "leak.tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving all columns unchanged."""
    return exclude_ids(docs, find_leaks(docs, benchmark, config))
