"""Column expressions for shingle sets and MinHash LSH bands.

Signatures use one-permutation hashing: a single hash assigns each shingle to a bin, and each bin
keeps its minimum. Empty bins are densified following Shrivastava, "Optimal Densification for Fast
and Accurate Minwise Hashing" (2017). The cost per shingle is thus independent of signature length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_128_digest

from lanetrust.llm.tokens import (
    WORDS,
    Tokens,
    to_hash_lists,
    hash_rows,
    map_text_chunks,
    mix64,
    to_struct_array,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 1 << 15


def compute_shingle_sets(texts: list[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    Only ASCII letters are lowercased. A shorter text yields a single shingle of all its words.
    """
    words = Tokens([text.lower() for text in texts], WORDS)
    starts, hashes = words.ngrams(shingle_size)
    shingle_offsets = np.searchsorted(starts, words.offsets)
    sets = []
    for i, count in enumerate(words.counts):
        if 0 < count < shingle_size:
            sets.append(hash_rows(words.hashes[None, words.offsets[i] :][:, :count]))
        else:
            shingles = np.sort(hashes[shingle_offsets[i] : shingle_offsets[i + 1]])
            sets.append(
                np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
            )
    return sets


def _flatten_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([np.empty(0, np.uint64), *sets]), sizes


def compute_signatures(sets: list[np.ndarray], num_bins: int) -> np.ndarray:
    """Return one MinHash signature row per set.

    The probability that two rows match in a bin equals the Jaccard similarity of their sets. An
    empty bin probes other bins in an order determined only by its index, and copies the value of
    the first one that was non-empty before densification.
    """
    hashes, sizes = _flatten_sets(sets)
    row_starts = np.arange(len(sets)) * num_bins
    sparse = np.full(len(sets) * num_bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(
        sparse,
        np.repeat(row_starts, sizes) + (hashes % num_bins).view(np.int64),
        hashes,
    )

    dense, last_attempt = sparse.copy(), 0
    pending = np.flatnonzero((sparse == _EMPTY_BIN) & np.repeat(sizes > 0, num_bins))
    while len(pending):
        attempts = (
            last_attempt + 1 + np.arange(max(_PROBE_BATCH_SIZE // len(pending), 1))
        )
        bin_idx = (pending % num_bins)[:, None]
        probed_bins = mix64((attempts * num_bins + bin_idx).view(np.uint64)) % num_bins
        candidates = sparse[pending[:, None] - bin_idx + probed_bins.view(np.int64)]
        fill_values = candidates[
            np.arange(len(pending)), (candidates != _EMPTY_BIN).argmax(axis=1)
        ]
        dense[pending] = fill_values
        pending = pending[fill_values == _EMPTY_BIN]
        last_attempt = attempts[-1]
    return dense.reshape(len(sets), num_bins)


def _compute_fingerprints(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([xxh3_128_digest(shingles) for shingles in sets], pa.binary())


@dataclass(frozen=True)
class MinHash:
    """MinHash with banded locality-sensitive hashing (LSH).

    Sets with Jaccard similarity s share a bucket with probability
    1 - (1 - s ** band_size) ** bands. With the defaults, the false negative rate is 8 per million
    at s = 0.8 and 1 per billion at s = 0.85.
    """

    shingle_words: int = 5
    bands: int = 64
    band_size: int = 8

    def sketch(self, text: Column) -> Column:
        """Return the size, 128-bit ``fingerprint`` and per-band buckets of a text's shingle set."""
        return map_text_chunks(
            self._sketches,
            "n_shingles long, fingerprint binary, buckets array<long>",
            text,
        )

    def full_set(self, text: Column) -> Column:
        """Return a text's ``fingerprint`` and all of its ``shingles``."""
        return map_text_chunks(
            self._full_sets, "fingerprint binary, shingles array<long>", text
        )

    def _sketches(self, texts: list[bytes]) -> pa.Array:
        sets = compute_shingle_sets(texts, self.shingle_words)
        signatures = compute_signatures(sets, self.bands * self.band_size)
        band_hashes = hash_rows(
            signatures.reshape(len(sets), self.bands, self.band_size)
        )
        buckets = band_hashes + np.arange(self.bands, dtype=np.uint64)
        return to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            fingerprint=_compute_fingerprints(sets),
            buckets=to_hash_lists(buckets.ravel(), np.full(len(sets), self.bands)),
        )

    def _full_sets(self, texts: list[bytes]) -> pa.Array:
        sets = compute_shingle_sets(texts, self.shingle_words)
        return to_struct_array(
            fingerprint=_compute_fingerprints(sets),
            shingles=to_hash_lists(*_flatten_sets(sets)),
        )
