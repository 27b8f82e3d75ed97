"""Writer for Zstandard-compressed web archives, with payload deduplication."""

import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, count, islice
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetrust.llm.frames import join_lookup
from lanetrust.llm.warc import HEADER_TERMINATOR, DICTIONARY_FRAME_MAGIC
from lanetrust.session import materialize
from lanetrust.sources.folders import Folder
from lanetrust.sources.streams import create_file

# The WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAGE_URN = "urn:x-page"
_MIN_SAMPLES = 16


@dataclass(frozen=True)
class ArchiveOptions:
    min_revisit_bytes: int = 100
    """Smaller payloads are not deduplicated, since a revisit record would save no space."""
    file_bytes: int = 1 << 27
    """Roll over to a new file at this size, since each file is read by a single task."""
    dictionary_bytes: int = 1 << 15
    level: int = 3


def page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by this writer."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN}:\w+:(-?\d+)>$", 1).try_cast(
        "long"
    )


def _serialize_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + HEADER_TERMINATOR


def _serialize_record(page: dict, crawl_id: str, date: str) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        page["payload"] or b""
    )
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{_PAGE_URN}:{crawl_id}:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if page["payload"] is None:
        warc_headers["WARC-Type"] = "revisit"
        warc_headers["WARC-Profile"] = REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = f"<{_PAGE_URN}:{crawl_id}:{page['original']}>"
    return _serialize_headers("WARC/1.1", warc_headers) + block + HEADER_TERMINATOR


def _take_until_size(size: int, chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield chunks until their total length reaches or exceeds ``size`` bytes."""
    for chunk in chunks:
        yield chunk
        size -= len(chunk)
        if size <= 0:
            return


def _build_compressor(
    samples: list[bytes], options: ArchiveOptions
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Return the dictionary frame that starts each file, and the matching compressor."""
    prefixes = [sample[: options.dictionary_bytes] for sample in samples]
    try:
        dictionary = zstandard.train_dictionary(
            options.dictionary_bytes, prefixes, k=1024, d=8
        )
    except zstandard.ZstdError:  # Too few training samples; the dictionary is optional.
        return b"", zstandard.ZstdCompressor(options.level, write_checksum=True)
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(
        options.level, dictionary, write_checksum=True
    )
    return (
        struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed,
        compressor,
    )


def _write_files(
    records: Iterator[bytes], stem: str, options: ArchiveOptions
) -> Iterator[dict]:
    samples = [
        *islice(records, _MIN_SAMPLES),
        *_take_until_size(32 * options.dictionary_bytes, records),
    ]
    dictionary_frame, compressor = _build_compressor(samples, options)
    frames = map(compressor.compress, chain(samples, records))
    for index, first_frame in zip(count(), frames):
        stats = {
            "path": f"{stem}-{index:03}.warc.zst",
            "records": 0,
            "bytes": len(dictionary_frame),
        }
        with create_file(stats["path"]) as file:
            file.write(dictionary_frame)
            for frame in _take_until_size(
                options.file_bytes, chain([first_frame], frames)
            ):
                stats["bytes"] += file.write(frame)
                stats["records"] += 1
        yield stats


def _deduplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Null out payloads that duplicate the payload of an ``original`` page with a lower ID."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        "page_id", F.col("url").cast("binary"), payload.alias("payload")
    )
    hashed = hashed.withColumns(
        {"digest": F.sha2("payload", 256), "size": F.length("payload")}
    )
    duplicates = materialize(
        hashed.filter(F.col("size") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .filter(F.col("pages") > 1)
        .drop("pages")
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    digest = F.col("digest")
    joined = join_lookup(
        hashed,
        duplicates,
        digest,
        "left",
        spread_by=["page_id"],
        payload_bytes=F.length(digest),
    )
    return joined.withColumn("payload", F.when(~is_revisit, F.col("payload")))


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    options: ArchiveOptions = ArchiveOptions(),
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the files written.

    Among pages with identical payloads, the one with the lowest ID is written as a response and
    the rest as revisits of it. A retried task overwrites only its own files.

    Null HTML becomes an empty payload, and payloads are never truncated. Null or empty URLs are
    written as ``about:blank``; others are percent-encoded as needed for a header. A page with a
    null ID is never used as an original. Duplicate rows produce duplicate records. Empty input
    produces an empty folder. Other columns are ignored.
    """
    target = Folder(pages.sparkSession, output_dir)
    target.make()
    base_path = target.address
    crawl_id = uuid.uuid4().hex
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(i, 256) for batch in batches for i in range(0, len(batch), 256)
        )
        records = (
            _serialize_record(page, crawl_id, date)
            for rows in slices
            for page in rows.to_pylist()
        )
        stem = f"{base_path}/{crawl_id}-{TaskContext.get().partitionId():05}"
        for stats in _write_files(records, stem, options):
            yield pa.RecordBatch.from_pylist([stats])

    deduplicated = _deduplicate_payloads(pages, options.min_revisit_bytes)
    # Sort deterministically so that a retried task splits its files at the same records.
    ordered = deduplicated.sortWithinPartitions("page_id", "digest", "url")
    return materialize(
        ordered.mapInArrow(write_partition, "path string, records long, bytes long")
    )
