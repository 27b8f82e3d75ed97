"""Format conversations as token ids with a loss mask.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. Role and text are tokenized separately, and the
special tokens are inserted as reserved ids that no text can encode to. No token crosses a segment
boundary, so the mask can be computed from prefix sums of the segment lengths. Special-token strings
in the text are also escaped, which keeps turns unambiguous when the ids are decoded to a string.
"""

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, groupby
from math import inf
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanetrust.llm.frames import join_lookup, materialize_with_index, share
from lanetrust.session import materialize

START, END = "<|im_start|>", "<|im_end|>"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SEGMENTS_PER_TURN = 5
_TEXT_SEGMENT_INDEX = 2
_BATCH_ROWS = 64
_LONG_TEXT_THRESHOLD = 100_000
"""Length in characters. tiktoken's pre-tokenizer can overflow its stack on much longer texts."""


def escape_special_tokens(text: str) -> str:
    """Insert a backslash into every ``<|``, including sequences that are already escaped."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


class DecodedConversation(NamedTuple):
    turns: list[tuple[str, str]]
    """The role and unescaped text of each turn."""
    loss_text: str
    """The unescaped text of all tokens selected by the loss mask."""
    formatted: str


@dataclass(frozen=True)
class ChatTemplate:
    ranks: dict[bytes, int]
    """The BPE vocabulary. The two ids after the highest rank are reserved for special tokens."""
    trained_role: str = "assistant"
    train_on_end: bool = False
    """Whether the loss mask includes the end token of each ``trained_role`` turn."""

    @classmethod
    def from_file(cls, path: str | None = None, **options) -> "ChatTemplate":
        """Load a tiktoken rank file, by default from the ``TOKENIZER_DIR`` directory."""
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"pass a path, or set TOKENIZER_DIR to where {DEFAULT_VOCABULARY} is"
            )
        vocab_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        entries = map(bytes.split, vocab_path.read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, **options
        )

    @cached_property
    def start_id(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def end_id(self) -> int:
        return self.start_id + 1

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        special_tokens = {START: self.start_id, END: self.end_id}
        return tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "piece", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )

    def _encode(self, text: str) -> list[int]:
        """Encode text. Long input is pre-split with the same pattern, so the ids are unchanged."""
        if len(text) <= _LONG_TEXT_THRESHOLD:
            return self.encoding.encode_ordinary(text)
        pieces = (match[0] for match in regex.finditer(SPLIT_PATTERN, text))
        return list(chain.from_iterable(map(self._unsplit.encode_ordinary, pieces)))

    def segments(self, role: str, text: str) -> list[list[int]]:
        """Encode one turn as five segments: start token, role line, text, end token and newline."""
        header = self._encode(f"{quote(role, safe=' ')}\n")
        body = self._encode(escape_special_tokens(text))
        return [[self.start_id], header, body, [self.end_id], [self.ranks[b"\n"]]]

    def assemble(
        self, roles: Sequence[str], segments: Sequence[list[int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the segments of consecutive turns and return the token ids and loss mask."""
        offsets = np.cumsum([0, *map(len, segments)])
        trained = _SEGMENTS_PER_TURN * np.flatnonzero(
            [role == self.trained_role for role in roles]
        )
        mask_deltas = np.zeros(offsets[-1], np.int8)
        mask_deltas[offsets[trained + _TEXT_SEGMENT_INDEX]] += 1
        mask_deltas[offsets[trained + _TEXT_SEGMENT_INDEX + 1 + self.train_on_end]] -= 1
        ids = np.fromiter(chain.from_iterable(segments), np.int32, offsets[-1])
        return ids, np.cumsum(mask_deltas) > 0

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        sizes = np.zeros(self.end_id + 1, np.int64)
        sizes[list(self.ranks.values())] = list(map(len, self.ranks))
        sizes[self.start_id :] = len(START), len(END)
        return sizes

    def decode(self, ids: np.ndarray, mask: np.ndarray) -> DecodedConversation:
        """Decode token ids, locating turn boundaries by special-token id, not by text search."""
        decoded_bytes = self.encoding.decode_bytes(ids.tolist())
        offsets = np.concatenate([[0], self._token_sizes[ids].cumsum()])

        def decode_spans(starts: np.ndarray, ends: np.ndarray) -> Iterator[str]:
            spans = zip(offsets[starts], offsets[ends], strict=True)
            return (decoded_bytes[start:end].decode() for start, end in spans)

        turn_starts, turn_ends = (
            np.flatnonzero(ids == token) for token in (self.start_id, self.end_id)
        )
        turns = (
            turn.split("\n", 1) for turn in decode_spans(turn_starts + 1, turn_ends)
        )
        mask_bounds = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))
        return DecodedConversation(
            [(unquote(role), unescape(text)) for role, text in turns],
            "".join(map(unescape, decode_spans(mask_bounds[::2], mask_bounds[1::2]))),
            decoded_bytes.decode(),
        )


def _map_partitions(rows: DataFrame, transform, output_ddl: str) -> DataFrame:
    """Apply ``transform`` to each partition. It must yield tuples that start with ``conv_id``.

    Array columns are passed as NumPy arrays, and only a few rows are held in memory at a time.
    """
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(output_ddl)])
    row_type = pa.struct(to_arrow_schema(schema))

    def iter_values(column: pa.Array) -> Iterable:
        if pa.types.is_list(column.type):
            return (scalar.values.to_numpy(zero_copy_only=False) for scalar in column)
        return (scalar.as_py() for scalar in column)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*map(iter_values, batch.columns))
        )
        for output_rows in batched(transform(input_rows), _BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return rows.mapInArrow(transform_batches, schema)


@dataclass(frozen=True)
class SplitConfig:
    """Thresholds for splitting a long conversation across rows, at a prompt following a response.

    A prompt stays with its response unless they and the turns between them exceed ``turns``.
    """

    turns: int = 1024
    """Approximate turns per section of a longer conversation. Sections run as separate tasks."""
    tokens: int = 1 << 16
    """Soft token limit per part of a section. Once reached, the part ends at the next split point."""


def _turn_sort_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]


def _with_sections(
    turns: DataFrame, section_turns: int, response_role: str
) -> DataFrame:
    """Add each turn's ``section`` and an ``only_section`` flag for unsplit conversations.

    Turns of long conversations are ranked in parallel and split into fixed-size chunks. The last
    prompt of each chunk, and every turn after it, is assigned to the next section.
    """

    def join_conversation_stats(rows: DataFrame, stats: DataFrame) -> DataFrame:
        lookup = materialize(stats)
        spread_by = ["turn", "text"]
        return join_lookup(rows, lookup, F.col("conv_id"), "left", spread_by=spread_by)

    counts = turns.groupBy("conv_id").count().where(F.col("count") > section_turns)
    flagged = join_conversation_stats(turns, counts).withColumn(
        "only_section", F.isnull("count")
    )
    ranked, _ = materialize_with_index(
        flagged.where("NOT only_section"), "rank", "conv_id", *_turn_sort_order()
    )
    with_offsets = join_conversation_stats(
        ranked, ranked.groupBy("conv_id").agg(F.min("rank").alias("first"))
    )

    chunk_window = Window.partitionBy("conv_id", "stretch")
    is_response = F.col("role") == response_role
    prompt_rank = F.when(
        F.lag(is_response).over(chunk_window.orderBy("rank")) & ~is_response,
        F.col("rank"),
    )
    in_next_section = (F.col("rank") >= F.max("opens").over(chunk_window)).eqNullSafe(
        True
    )
    sectioned = (
        with_offsets.withColumn(
            "stretch", F.expr(f"(rank - first) DIV {section_turns:d}")
        )
        .withColumn("opens", prompt_rank)
        .withColumn("section", F.col("stretch") + in_next_section.cast("long"))
    )
    return flagged.where("only_section").unionByName(sectioned.select(flagged.columns))


def format_conversations(
    turns: DataFrame, template: ChatTemplate, split_config: SplitConfig | None = None
) -> DataFrame:
    """Build ``input_ids`` and ``loss_mask`` from ``conv_id``, ``turn``, ``role`` and ``text``.

    Each conversation produces one row with ``whole`` set to true. If a conversation may be too long
    for a task or model, pass ``split_config`` to split it into rows ordered by ``section`` and
    ``part``. A turn's text is never split or truncated, and turn numbers only determine order.

    Null roles and texts are treated as empty, null turn numbers sort last, and rows with a null
    ``conv_id`` form one conversation. Ties on ``turn`` are broken by role, then text. Duplicate
    rows are kept as repeated turns. Empty input produces empty output. Other columns are not read.
    """
    shared_template = share(turns.sparkSession, template)
    response_role = template.trained_role
    token_limit = split_config.tokens if split_config else inf

    def encode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (*key, only_section), section_rows in groupby(rows, itemgetter(0, 1, 2)):
            part, roles, segments, n_tokens = 0, [], [], 0
            for *_, role, text in section_rows:
                if n_tokens >= token_limit and roles[-1] == response_role != role:
                    yield *key, part, False, *shared_template.value.assemble(
                        roles, segments
                    )
                    part = part + 1
                    roles = []
                    segments = []
                    n_tokens = 0
                roles.append(role)
                segments += shared_template.value.segments(role, text)
                n_tokens += sum(map(len, segments[-_SEGMENTS_PER_TURN:]))
            yield *key, part, only_section and not part, *shared_template.value.assemble(
                roles, segments
            )

    sanitized_cols = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    rows = turns.select("conv_id", "turn", *sanitized_cols).selectExpr(
        "*", "0L section", "TRUE only_section"
    )
    if split_config:
        rows = _with_sections(rows, split_config.turns, response_role)
    partition_cols = ("conv_id", "section")
    ordered = rows.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, *_turn_sort_order()
    )
    return _map_partitions(
        ordered.select("conv_id", "section", "only_section", "role", "text"),
        encode_partition,
        "section long, part long, whole boolean, input_ids array<int>, loss_mask array<boolean>",
    )


def decode_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each row into ``turns``, ``loss_text`` and the ``formatted`` string."""
    shared_template = share(formatted.sparkSession, template)

    def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*metadata, *shared_template.value.decode(ids, mask))
            for *metadata, ids, mask in rows
        )

    return _map_partitions(
        formatted.select(
            "conv_id", "section", "part", "whole", "input_ids", "loss_mask"
        ),
        decode_partition,
        "section long, part long, whole boolean, turns array<struct<role: string, text: string>>,"
        " loss_text string, formatted string",
    )


def _iter_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        hashers, total_sizes = (hashlib.sha256(), hashlib.sha256()), np.zeros(
            3, np.int64
        )
        for _, is_whole, texts, part_sizes in parts:
            for hasher, text in zip(hashers, texts, strict=True):
                hasher.update(text.encode())
            total_sizes += part_sizes
        yield conv_id, *(
            texts if is_whole else (hasher.hexdigest() for hasher in hashers)
        ), *total_sizes


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute sizes and SHA-256 digests per conversation from its decoded ids and loss mask.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline, and
    ``loss_sha256`` covers the text selected by the loss mask. Unsplit conversations are hashed as
    they are decoded, so digests are shuffled instead of text. SHA-256 is sequential, so the parts
    of a split conversation stream through a single task without accumulating in memory.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    texts = F.array(F.array_join(lines, ""), "loss_text")
    digests = F.transform(texts, lambda text: F.sha2(text, 256))
    parts = decode_conversations(formatted, template).select(
        "conv_id",
        "section",
        "part",
        "whole",
        F.when(F.col("whole"), digests).otherwise(texts).alias("texts"),
        F.array(F.size("turns"), F.length("loss_text"), F.length("formatted")).alias(
            "sizes"
        ),
    )
    ordered = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return _map_partitions(
        ordered.drop("section", "part"),
        _iter_digests,
        "turns_sha256 string, loss_sha256 string, n_turns long, loss_chars long,"
        " formatted_chars long",
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
