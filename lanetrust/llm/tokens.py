"""Vectorised tokenisation and n-gram hashing on flat NumPy arrays, for use inside Spark tasks."""

import ctypes
import string
import sys
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 512

_WHITESPACE = string.whitespace.encode()
_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Each table maps bytes to classes. A token is a run of one class, and class 0 marks delimiters.
WORDS = bytes(byte not in _WHITESPACE for byte in range(256))
ALPHANUMERIC_WORDS = bytes(byte not in _NON_ALPHANUMERIC for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(
    0 if byte in _WHITESPACE else 1 + (byte in _NON_ALPHANUMERIC) for byte in range(256)
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Permute 64-bit values so that every bit depends on all others (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_rows(hashes: np.ndarray) -> np.ndarray:
    """Combine 64-bit hashes along the last axis into one hash per sequence."""
    combined = np.zeros(hashes.shape[:-1], np.uint64)
    for column in np.moveaxis(hashes, -1, 0):
        combined *= _ODD_MULTIPLIER
        combined += column
    return mix64(combined)


def release_memory() -> None:
    """Release freed memory to the OS, so that reused workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield UTF-8 texts in chunks of about one megabyte to bound a task's working memory.

    Texts are never split across chunks. Nulls become empty byte strings.
    """
    chunk, chunk_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        if chunk_bytes >= CHUNK_BYTES or len(chunk) == CHUNK_ROWS:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(text.as_py() or b"")
        chunk_bytes += len(chunk[-1])
    yield chunk
    release_memory()


def map_text_chunks(
    func: Callable[[list[bytes]], pa.Array], return_type: DataType | str, text: Column
) -> Column:
    """Apply ``func`` to chunks of ``text`` in an Arrow UDF. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    # Mark as nondeterministic so the optimizer does not copy the UDF into filters and run it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_hash_lists(hashes: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array of hashes into lists of Spark-compatible signed 64-bit integers."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))


class Tokens:
    """The tokens of a chunk of texts, flattened into one sequence.

    ``counts`` holds each text's token count, and ``owners`` holds each token's text index.
    """

    def __init__(self, texts: list[bytes], byte_classes: bytes):
        self._data = b" ".join([b"", *texts, b""])
        classes = np.frombuffer(self._data.translate(byte_classes), np.uint8)
        self._edges = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        self._is_token = classes[self._edges[:-1]] != 0
        text_boundaries = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.offsets = np.searchsorted(
            self._edges[:-1][self._is_token], text_boundaries
        )
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self) -> pa.Array:
        """Return the bytes of each token."""
        if not self.offsets[-1]:
            return pa.array([], pa.large_binary())
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._data)]
        runs = pa.Array.from_buffers(pa.large_binary(), len(self._is_token), buffers)
        return runs.filter(self._is_token)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each token. Only distinct tokens are hashed in Python."""
        encoded = self.spellings().dictionary_encode()
        distinct_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct_tokens), np.uint64, len(distinct_tokens)
        )
        return hashes[encoded.indices.to_numpy()]

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every ``width``-token n-gram within a single text."""
        if len(self.hashes) < width:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        hashes = hash_rows(np.lib.stride_tricks.sliding_window_view(self.hashes, width))
        starts = np.flatnonzero(self.owners[: len(hashes)] == self.owners[width - 1 :])
        return starts, hashes[starts]

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the sorted indices of the tokens covered by the n-grams at ``starts``."""
        is_covered = np.zeros(self.offsets[-1], bool)
        for offset in range(width):
            is_covered[starts + offset] = True
        return np.flatnonzero(is_covered)

    def tally(
        self, token_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the given tokens per text, or sum their ``weights`` if provided."""
        return np.bincount(self.owners[token_indices], weights, len(self.counts))
