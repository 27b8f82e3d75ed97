"""Exact counts of all frequent phrases, computed by iteratively counting pairs of ranked ids.

The corpus is read once and stored as integer streams, each covering a few megabytes of text.
Frequent words are ranked by count, and pairs of adjacent ranks are counted in tiles. Frequent pairs
are then ranked and replace the words in the streams. Two adjacent pairs overlap to form a trigram,
and so on. Infrequent items are pruned to gaps, since no phrase is more frequent than its parts (the
Apriori property), so the streams shrink with every iteration.

Full dictionaries are never broadcast because they grow with the corpus. Instead, streams are
grouped into blocks, each of which emits partial counts for its distinct words or pairs and receives
the ranks of the frequent ones. However common a word or passage is, it produces at most one entry
per stream. Only a fixed number of top-ranked pairs, which nearly every block needs, are broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrust.llm.frames import MAX_HOT_KEYS, materialize_with_index, share
from lanetrust.llm.pair_tiles import GAP, Grid, Pairs
from lanetrust.llm.tokens import Tokens, iter_text_chunks, to_hash_lists, mix64
from lanetrust.session import drop_materialized, materialize

PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_SEPARATORS = b" \t"

_DELIMITER_TOKEN = b"."
_NORMALIZATION_TABLE = bytes(
    _DELIMITER_TOKEN[0] if byte in PHRASE_DELIMITERS else byte for byte in range(256)
).lower()
_WORDS_AND_DELIMITERS = bytes(
    0 if byte in WORD_SEPARATORS else 1 + (byte in _DELIMITER_TOKEN)
    for byte in range(256)
)
_RANK_COLUMNS = ["tile", "cell", "id"]


@dataclass(frozen=True)
class PhraseCountConfig:
    """Only ``min_count`` and ``max_words`` affect the result; the other settings bound memory."""

    min_count: int = 30
    max_words: int = 4
    stream_tokens: int = 1 << 20
    block_tokens: int = 1 << 23
    shard_pairs: int = 1 << 20
    broadcast_pairs: int = MAX_HOT_KEYS
    tile_side: int = 256


def _pack(stream: np.ndarray) -> bytes:
    """Compress a stream, splitting it into byte planes first since most high bytes are zero."""
    byte_planes = (stream.astype("<i8") - GAP).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def _unpack(packed: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.ascontiguousarray(byte_planes.T).view("<i8").ravel() + GAP


class _BlockBuilder:
    """Accumulates a block's streams, each with its own dictionary of (token, language) pairs."""

    def __init__(self) -> None:
        self.langs: dict[str, int] = {}
        self.size = 0
        self._streams = []
        self._spellings = []
        self._owners = []

    def add(self, tokens: pa.Array, lang_ids: np.ndarray) -> None:
        stream, vocab, lang_ids = _dictionary_encode_tokens(tokens, lang_ids)
        self._streams.append(stream)
        self._spellings.append(vocab)
        self._owners.append(lang_ids)
        self.size += len(stream)

    def rows(self, block_id: int) -> pa.RecordBatch:
        """Return one row per stream, encoded as indices into the vocabulary in the first row."""
        indices, words, lang_ids = _dictionary_encode_tokens(
            pa.concat_arrays(self._spellings), np.concatenate(self._owners)
        )
        is_word = ~pc.starts_with(words, _DELIMITER_TOKEN).to_numpy(
            zero_copy_only=False
        )
        indices = np.where(is_word, np.cumsum(is_word) - 1, GAP)[indices]
        packed = []
        counts = np.zeros(is_word.sum(), np.int64)
        for stream, vocab_lang_ids in zip(self._streams, self._owners, strict=True):
            stream = indices[stream]
            indices = indices[len(vocab_lang_ids) :]
            counts += np.bincount(stream[stream != GAP], minlength=len(counts))
            packed.append(_pack(stream))
        vocab = {
            "lang": pa.array(list(self.langs), pa.string()).take(lang_ids[is_word]),
            "word": words.filter(is_word).cast(pa.binary()),
            "n": counts,
        }
        offsets = [0] + [len(counts)] * len(packed)
        list_cols = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in vocab.items()
        }
        return pa.record_batch(
            {"block": [block_id] * len(packed), "stream": packed, **list_cols}
        )


def _dictionary_encode_tokens(
    tokens: pa.Array, lang_ids: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Encode (token, language) pairs as indices, plus the dictionary's tokens and language ids."""
    encoded_tokens = tokens.dictionary_encode()
    encoded_pairs = pa.array(
        encoded_tokens.indices.to_numpy().astype(np.int64) << 32 | lang_ids
    ).dictionary_encode()
    pairs = encoded_pairs.dictionary.to_numpy()
    return (
        encoded_pairs.indices.to_numpy(),
        encoded_tokens.dictionary.take(pairs >> 32),
        pairs.astype(np.int32),
    )


def _iter_word_blocks(
    counting: PhraseCountConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a partition into streams at document boundaries and group them into numbered blocks."""
    block_ids = count(TaskContext.get().partitionId() << 32)
    block, tokens, lang_ids = _BlockBuilder(), [], []
    for batch in batches:
        lang_iter = iter(batch["lang"].to_pylist())
        for texts in iter_text_chunks(batch["text"]):
            normalized = [
                text.translate(_NORMALIZATION_TABLE) + _DELIMITER_TOKEN
                for text in texts
            ]
            tokenized = Tokens(normalized, _WORDS_AND_DELIMITERS)
            doc_lang_ids = [
                block.langs.setdefault(next(lang_iter), len(block.langs)) for _ in texts
            ]
            tokens.append(tokenized.spellings())
            lang_ids.append(
                np.repeat(np.array(doc_lang_ids, np.int32), tokenized.counts)
            )
            if sum(map(len, tokens)) >= counting.stream_tokens:
                block.add(pa.concat_arrays(tokens), np.concatenate(lang_ids))
                tokens, lang_ids = [], []
            if block.size >= counting.block_tokens:
                yield block.rows(next(block_ids))
                block = _BlockBuilder()
    if tokens:
        block.add(pa.concat_arrays(tokens), np.concatenate(lang_ids))
    if block.size:
        yield block.rows(next(block_ids))


def _remap_blocks(blocks: DataFrame, ranks: DataFrame, lookup_ids) -> DataFrame:
    """Cogroup each block with its ranks, remap its streams to the new ids and materialize them.

    Isolated ids are removed, consecutive gaps are collapsed, and streams with no pairs are dropped.
    """

    def remap_block(block: pa.Table, block_ranks: pa.Table) -> pa.Table:
        streams, pair_counts = [], []
        for stream in block["stream"]:
            ids = np.pad(
                lookup_ids(_unpack(stream), block_ranks), 1, constant_values=GAP
            )
            is_pair_start = (ids[:-1] != GAP) & (ids[1:] != GAP)
            in_pair = np.append(is_pair_start, False) | np.append(False, is_pair_start)
            streams.append(_pack(ids[in_pair | np.roll(in_pair, 1)]))
            pair_counts.append(is_pair_start.sum())
        return pa.table({"stream": streams, "n_pairs": pair_counts})

    # Rename the key so Spark does not resolve both sides of the cogroup to the same column.
    grouped_ranks = ranks.withColumnRenamed("block", "asked_by").groupBy("asked_by")
    cogrouped = blocks.select("block", "stream").groupBy("block").cogroup(grouped_ranks)
    streams = cogrouped.applyInArrow(remap_block, "stream binary, n_pairs long").filter(
        "n_pairs > 0"
    )
    return materialize(streams.withColumn("number", F.monotonically_increasing_id()))


def _lookup_word_ids(stream: np.ndarray, ranks: pa.Table) -> np.ndarray:
    vocab_indices = ranks["place"].to_numpy()
    ids = np.full(
        vocab_indices.max(initial=stream.max()) + 2, GAP
    )  # GAP (-1) indexes the extra entry.
    ids[vocab_indices] = ranks["id"].to_numpy()
    return ids[stream]


def _rows_to_pairs(table: pa.Table) -> Pairs:
    return Pairs(table["tile"].to_numpy(), table["cell"].to_numpy())


def _lookup_pair_ids(
    grid: Grid, first: Broadcast, stream: np.ndarray, block_ranks: pa.Table
) -> np.ndarray:
    ranks = pa.concat_tables(
        [first.value, block_ranks.select(_RANK_COLUMNS)], promote_options="default"
    )
    starts, pairs = grid.neighbours(stream)
    ids = np.full(len(stream), GAP)
    ids[starts] = grid.look_up(pairs, _rows_to_pairs(ranks), ranks["id"].to_numpy())
    return ids


def _find_frequent_pairs(
    blocks: DataFrame, grid: Grid, n_shards: int, min_count: int
) -> DataFrame:
    """Return each frequent pair's ``tile``, ``cell``, total ``n`` and the ``blocks`` containing it.

    The first tiles hold much of every stream, so counts are sharded by cell rather than by tile to
    avoid skew.
    """

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, stream in zip(
                batch["block"].to_numpy(), batch["stream"], strict=True
            ):
                (tiles, cells), counts = grid.count(grid.neighbours(_unpack(stream))[1])
                shard_keys = mix64(
                    mix64(tiles.view(np.uint64)) + cells.astype(np.uint64)
                )
                shard_keys = (shard_keys % n_shards).astype(
                    np.min_scalar_type(n_shards)
                )
                order = np.argsort(shard_keys, kind="stable")
                shards, sizes = np.unique(
                    shard_keys.astype(np.int64), return_counts=True
                )
                offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
                entries = {"tile": tiles, "cell": cells, "n": counts.astype(np.int32)}
                yield pa.record_batch(
                    {"shard": shards, "block": np.full(len(shards), block_id)}
                    | {
                        k: pa.ListArray.from_arrays(offsets, v[order])
                        for k, v in entries.items()
                    }
                )

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        entries = pa.table(
            {name: pc.list_flatten(shard[name]) for name in ("tile", "cell", "n")}
        )
        pairs = _rows_to_pairs(entries)
        (tiles, cells), totals = grid.count(pairs, entries["n"].to_numpy())
        is_frequent = totals >= min_count
        frequent_pairs = Pairs(tiles[is_frequent], cells[is_frequent])
        pair_indices = grid.look_up(pairs, frequent_pairs, np.arange(is_frequent.sum()))
        block_ids = np.repeat(
            shard["block"].to_numpy(), pc.list_value_length(shard["n"]).to_numpy()
        )
        pair_block_keys = np.sort((pair_indices << 32 | block_ids)[pair_indices != GAP])
        pair_indices, block_ids = np.divmod(
            pair_block_keys[np.diff(pair_block_keys, prepend=-1) > 0], 1 << 32
        )
        blocks_per_pair = to_hash_lists(block_ids, np.bincount(pair_indices))
        return pa.table(
            [*frequent_pairs, totals[is_frequent], blocks_per_pair],
            ["tile", "cell", "n", "blocks"],
        )

    partial_counts = blocks.select("block", "stream").mapInArrow(
        emit_partial_counts,
        "shard long, block long, tile array<long>, cell array<int>, n array<int>",
    )
    shards = partial_counts.groupBy("shard")
    return shards.applyInArrow(
        aggregate_shard, "tile long, cell int, n long, blocks array<long>"
    )


def count_phrases(
    docs: DataFrame, counting: PhraseCountConfig = PhraseCountConfig()
) -> tuple[DataFrame, list[DataFrame]]:
    """Count all words and the frequent phrases. ``lang`` and ``text`` must be non-null.

    Returns the total word count per language (``lang``, ``n``) and a list of frequent-phrase
    DataFrames, one per phrase length starting at one word. Each phrase has an ``id`` and a count
    ``n``. Single words also have ``lang`` and ``word``. Longer phrases have the ids of their prefix
    (``left``, all but the last word) and suffix (``right``, all but the first word).
    """
    word_blocks = docs.select("lang", "text").mapInArrow(
        partial(_iter_word_blocks, counting),
        "block long, stream binary, lang array<string>, word array<binary>, n array<long>",
    )
    blocks = materialized = materialize(word_blocks)
    block_vocab = blocks.select(
        "*", F.posexplode("word").alias("place", "spelt")
    ).selectExpr(
        "block",
        "place",
        "lang[place] AS lang",
        "CAST(spelt AS STRING) AS word",
        "n[place] AS n",
    )
    total_count = F.sum("n").alias("n")
    word_counts = materialize(block_vocab.groupBy("lang", "word").agg(total_count))
    frequent_words = word_counts.filter(F.col("n") >= counting.min_count)
    phrases, n_ids = materialize_with_index(
        frequent_words, "id", F.desc("n"), "lang", "word"
    )
    ranks = block_vocab.join(phrases.hint("merge"), ["lang", "word"]).select(
        "block", "place", "id"
    )
    levels, lookup_ids = [phrases], _lookup_word_ids

    while n_ids and len(levels) < counting.max_words:
        previous = materialized
        materialized = _remap_blocks(blocks, ranks, lookup_ids)
        drop_materialized(previous)
        n_pairs = materialized.agg(F.sum("n_pairs")).first()[0] or 0
        n_blocks = n_pairs // counting.block_tokens + 1
        n_shards = n_pairs // counting.shard_pairs + 1
        blocks = materialized.withColumn(
            "block", F.pmod(F.xxhash64("number"), n_blocks)
        )
        grid = Grid(n_ids, counting.tile_side)
        frequent_pairs = materialize(
            _find_frequent_pairs(blocks, grid, n_shards, counting.min_count)
        )
        phrases, n_ids = materialize_with_index(
            frequent_pairs, "id", F.desc("n"), "tile", "cell"
        )
        levels.append(phrases.withColumns(grid.ids()).drop("tile", "cell", "blocks"))
        if len(levels) < counting.max_words:
            is_hot = F.col("id") < counting.broadcast_pairs
            broadcast_ranks = share(
                docs.sparkSession,
                phrases.filter(is_hot).select(_RANK_COLUMNS).toArrow(),
            )
            ranks = phrases.filter(~is_hot).select(
                F.explode("blocks").alias("block"), *_RANK_COLUMNS
            )
            lookup_ids = partial(_lookup_pair_ids, grid, broadcast_ranks)
    return word_counts.groupBy("lang").agg(total_count), levels
