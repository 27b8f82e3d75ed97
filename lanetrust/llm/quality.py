"""Quality filtering based on whether a text is closer to trusted documents or to the raw corpus.

Both are modelled as multinomials over hashed unigrams and bigrams of words and punctuation, as in
Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A document's
score is the mean log ratio of its n-grams' probabilities. It is compared with a fixed threshold, so
filtering is deterministic. Heuristic rules on length and repetition take precedence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrust.llm.frames import with_struct_fields
from lanetrust.llm.tokens import (
    WORDS,
    WORDS_AND_PUNCTUATION,
    Tokens,
    iter_text_chunks,
    map_text_chunks,
    mix64,
    to_struct_array,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARS = bytes(
    byte for byte in range(256) if not WORDS[byte] or 0x80 <= byte < 0xC0
)
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " score double"
)


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = -0.4
    """Below -0.4, the average n-gram is 1.5 times more likely in the corpus than in trusted text."""


def _extract_features(tokens: Tokens, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start token index and hash bucket of every unigram and bigram."""
    starts, hashes = map(np.concatenate, zip(tokens.ngrams(1), tokens.ngrams(2)))
    return starts, (hashes % n_buckets).view(np.int64)


def count_ngrams(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                _, features = _extract_features(
                    Tokens(chunk, WORDS_AND_PUNCTUATION), n_buckets
                )
                bucket_counts += np.bincount(features, minlength=n_buckets)
        nonzero_buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "n": bucket_counts[nonzero_buckets]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    counts = np.zeros(n_buckets, np.int64)
    for bucket, total in partial_counts.groupBy("bucket").sum("n").collect():
        counts[bucket] = total
    return counts


def fit_log_ratios(
    trusted: DataFrame, corpus: DataFrame, n_buckets: int = 10_000
) -> np.ndarray:
    """Compute each bucket's log probability ratio of trusted texts to the whole corpus.

    Counts cover every ``text`` of both tables. The trusted distribution is smoothed towards the
    corpus by adding one to both a bucket's observed count and its expected count under the corpus.
    A small trusted set therefore gives moderate log ratios, and one with no words gives all zeros.
    """
    trusted_counts = count_ngrams(trusted, n_buckets)
    corpus_counts = count_ngrams(corpus, n_buckets)
    corpus_probs = (corpus_counts + 1) / (corpus_counts + 1).sum()
    ratios = (trusted_counts + 1) / (trusted_counts.sum() * corpus_probs + 1)
    return np.log(ratios / np.average(ratios, weights=corpus_probs))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Tokens) -> np.ndarray:
    starts, hashes = words.ngrams(REPEAT_WINDOW)
    doc_ngram_keys = hashes ^ mix64(words.owners[starts].view(np.uint64))
    _, inverse, counts = np.unique(
        doc_ngram_keys, return_inverse=True, return_counts=True
    )
    return words.tally(words.covered(starts[counts[inverse] > 1], REPEAT_WINDOW))


def _measure(log_ratios: np.ndarray, texts: list[bytes]) -> pa.Array:
    def map_texts(metric_fn) -> np.ndarray:
        return np.fromiter(map(metric_fn, texts), np.int64, len(texts))

    words = Tokens(texts, WORDS)
    tokens = Tokens(texts, WORDS_AND_PUNCTUATION)
    starts, features = _extract_features(tokens, len(log_ratios))
    return to_struct_array(
        n_words=words.counts,
        word_chars=map_texts(lambda text: len(text.translate(None, _NOT_WORD_CHARS))),
        n_symbols=map_texts(
            lambda text: len(text) - len(text.translate(None, SYMBOLS))
        ),
        n_dup_lines=map_texts(_count_duplicate_lines),
        n_repeat_words=_count_repeated_words(words),
        score=tokens.tally(starts, log_ratios[features])
        / np.maximum(tokens.tally(starts), 1),
    )


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and filter flags computed on the full ``text``, without a shuffle.

    - ``n_words``, ``word_chars``: words split on ASCII whitespace, and their total code points;
    - ``n_symbols``: characters in ``SYMBOLS``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``score``: the mean of ``log_ratios`` over the text's n-grams;
    - ``base_failed``: too few words or too many repeated words;
    - ``kept``: passed the base rules and scored at least ``rules.min_score``.

    A null or empty text gets 0 for every metric and fails. Rows are evaluated independently, so
    duplicate rows get identical results and empty input gives empty output. Other columns pass
    through, including nulls; existing columns with one of the names above are overwritten.
    """
    metrics = map_text_chunks(
        partial(_measure, log_ratios), _METRICS_SCHEMA, F.col("text")
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    return with_struct_fields(docs, metrics).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= rules.min_score),
        }
    )
