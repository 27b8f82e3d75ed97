"""Word vectors trained by random indexing and pooled into one vector per text.

Each token has a sparse random index vector per direction and distance. A word's vector is the sum
of the index vectors of its context tokens across the corpus (Kanerva et al., "Random Indexing of
Text Samples for Latent Semantic Analysis", 2000; Sahlgren et al., "Permutations as a Means to
Encode Order in Word Space", 2008). Training takes a single pass, and integer sums make the result
independent of aggregation order.

Tokens are case-sensitive words and runs of punctuation. They are hashed into a fixed-size table,
so no vocabulary is collected and each task shuffles only a few megabytes regardless of input size.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrust.llm.tokens import WORDS_AND_PUNCTUATION, Tokens, iter_text_chunks, mix64

MAX_CELLS = 1 << 23
"""Size limit for the vector table, which is collected to the driver and broadcast."""

_NUM_CHUNKS = 64
_CHUNK_SCHEMA = "strip int, sums binary"
_REDUCE_FAN_IN = 1024


@dataclass(frozen=True)
class RandomIndexing:
    rows: int = 1 << 15
    """Number of hash buckets. Colliding words share a vector, dominated by the most frequent."""
    dimensions: int = 64
    window: int = 2
    """Number of context tokens on each side of a word."""
    nonzeros: int = 2
    """Number of nonzero entries per index vector, alternating between 1 and -1."""
    seed: int = 0

    def __post_init__(self) -> None:
        if self.rows * self.dimensions > MAX_CELLS:
            raise ValueError(f"the table may have at most {MAX_CELLS} cells")

    def index_entries(
        self, hashes: np.ndarray, offset: int
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the dimensions and signs of the index vectors for context tokens at ``offset``."""
        for entry in range(self.nonzeros):
            salt = np.random.SeedSequence([self.seed, offset + self.window, entry])
            salted_hashes = mix64(hashes ^ salt.generate_state(1, np.uint64))
            yield ((salted_hashes >> 32) * self.dimensions >> 32).view(np.int64), (
                -1
            ) ** entry

    def add_contexts(self, sums: np.ndarray, texts: list[bytes]) -> None:
        """Add each token's context index vectors to its row of the flattened table, in place."""
        tokens = Tokens(texts, WORDS_AND_PUNCTUATION)
        row_starts = (tokens.hashes % self.rows).view(np.int64) * self.dimensions
        for distance in range(1, self.window + 1):
            left = np.flatnonzero(tokens.owners[:-distance] == tokens.owners[distance:])
            for targets, offset in ((left, distance), (left + distance, -distance)):
                for dimension, sign in self.index_entries(
                    tokens.hashes[targets + offset], offset
                ):
                    np.add.at(sums, row_starts[targets] + dimension, sign)


@dataclass(frozen=True)
class WordVectors:
    table: np.ndarray
    """One unit vector per hash bucket, or a zero vector if its words had no context tokens."""

    @property
    def n_features(self) -> int:
        return 2 * self.table.shape[1] + 3

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """Return the mean and standard deviation of each text's token vectors, plus token stats.

        The stats are the log token count, the log ratio of tokens to distinct vectors, and the L2
        norm of the relative token frequencies, which is 1 if all tokens are identical. A text
        without tokens produces all zeros.
        """
        tokens = Tokens(texts, WORDS_AND_PUNCTUATION)
        n_rows = len(self.table)
        keys = tokens.owners * n_rows + (tokens.hashes % n_rows).view(np.int64)
        keys, counts = np.unique(keys, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * n_rows)
        rows = keys % n_rows
        weights = (counts / tokens.counts[keys // n_rows]).astype(np.float32)

        means, mean_squares = np.zeros((2, len(texts), self.table.shape[1]))
        for i in np.flatnonzero(tokens.counts):
            span = slice(offsets[i], offsets[i + 1])
            vectors = self.table[rows[span]]
            means[i], mean_squares[i] = (
                weights[span] @ vectors,
                weights[span] @ vectors**2,
            )
        stddevs = np.sqrt(np.maximum(mean_squares - means**2, 0))
        log_count, log_distinct = np.log1p([tokens.counts, np.diff(offsets)])
        weight_norms = np.sqrt(np.bincount(keys // n_rows, weights**2, len(texts)))
        return np.column_stack(
            [means, stddevs, log_count, log_count - log_distinct, weight_norms]
        )


def _serialize_chunks(
    chunks: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for chunk_id, sums in chunks:
        if sums.any():
            columns = [
                pa.array([chunk_id], pa.int32()),
                [zstandard.compress(sums.tobytes(), 1)],
            ]
            yield pa.record_batch(columns, ["strip", "sums"])


def _deserialize_chunk(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int64)


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for chunk_id, sums in zip(
            batch["strip"].to_pylist(), batch["sums"], strict=True
        ):
            totals[chunk_id] = totals[chunk_id] + _deserialize_chunk(sums.as_py())
    yield from _serialize_chunks(totals.items())


def compute_context_sums(
    docs: DataFrame, indexing: RandomIndexing = RandomIndexing()
) -> np.ndarray:
    """Sum the context index vectors per hash bucket over the full ``text`` of every document.

    Per-task tables are merged chunk by chunk in a two-level tree aggregation, so that no reducer
    receives a table from every task.
    """
    n_cells = indexing.rows * indexing.dimensions

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_cells, np.int64)
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                indexing.add_contexts(sums, texts)
        yield from _serialize_chunks(enumerate(np.array_split(sums, _NUM_CHUNKS)))

    totals = (
        docs.select(F.col("text").alias("text"))
        .mapInArrow(accumulate, _CHUNK_SCHEMA)
        .withColumn("party", F.floor(F.spark_partition_id() / _REDUCE_FAN_IN))
        .repartition("strip", "party")
        .mapInArrow(_sum_chunks, _CHUNK_SCHEMA)
        .repartition("strip")
        .mapInArrow(_sum_chunks, _CHUNK_SCHEMA)
    )
    table = np.zeros(n_cells, np.int64)
    chunks = np.array_split(table, _NUM_CHUNKS)
    for chunk_id, sums in totals.collect():
        chunks[chunk_id][:] = _deserialize_chunk(sums)
    return table.reshape(indexing.rows, indexing.dimensions)


def fit_word_vectors(
    docs: DataFrame, indexing: RandomIndexing = RandomIndexing()
) -> WordVectors:
    """Fit word vectors on the ``text`` column of all rows. Other columns are ignored.

    Null and empty texts have no effect, and duplicates are counted each time. Empty input produces
    all-zero vectors.
    """
    sums = compute_context_sums(docs, indexing).astype(np.float64)
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return WordVectors((sums / np.maximum(norms, 1)).astype(np.float32))
