"""Reader for Zstandard-compressed web archives (``.warc.zst``).

A file may start with a skippable frame containing a compression dictionary, followed by one frame
per WARC record. Spark distributes the paths across tasks, and each task streams its files frame by
frame, so memory usage is bounded by the largest record rather than by the file size.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lanetrust.llm.frames import skew_join
from lanetrust.session import create_literal_df, materialize
from lanetrust.sources.folders import Folder
from lanetrust.sources.packing import repartition_by_size
from lanetrust.sources.streams import open_file, walk_files

# Magic numbers for Zstandard frames, dictionaries, skippable frames, and the specific skippable
# frame in which web archives store their dictionary.
FRAME_MAGIC = 0xFD2FB528
DICTIONARY_MAGIC = 0xEC30A437
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

HEADER_TERMINATOR = b"\r\n\r\n"
VERSIONS = ("WARC/1.0", "WARC/1.1")
# Header fields that WARC 1.1 requires on every record, and additional ones by record type.
REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
REQUIRED_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
    "conversion": ("warc-target-uri",),
}

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)

MAX_RECORD_BYTES = 1 << 28
"""Default size limit that guards against decompression bombs; larger records count as corrupt."""

_BATCH_BYTES = 1 << 22
_DECOMPRESS_CHUNK_BYTES = 1024
"""A chunk of this size decompresses to at most 32 MB."""
_BATCH_ROWS = 4096
_RLE_BLOCK_TYPE = 1
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


class CorruptArchiveError(ValueError):
    """Raised when data violates the Zstandard or WARC format."""


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read ``size`` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while size:
        chunks.append(stream.read(min(size, _BATCH_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError("the file ends inside a frame")
        size -= len(chunks[-1])
    return b"".join(chunks)


def _parse_magic_number(data: bytes) -> int:
    return int.from_bytes(data[:4], "little")


def _read_next_frame(stream: BinaryIO) -> bytes:
    """Return the next compressed frame (empty at EOF), using block headers to find its end."""
    magic = stream.read(4)
    if not magic:
        return b""
    if _parse_magic_number(magic) in SKIPPABLE_MAGICS:
        size = _read_exactly(stream, 4)
        return magic + size + _read_exactly(stream, *struct.unpack("<I", size))
    if _parse_magic_number(magic) != FRAME_MAGIC:
        raise CorruptArchiveError("no Zstandard frame starts here")

    prefix = magic + _read_exactly(stream, 1)
    parts = [
        prefix,
        _read_exactly(stream, zstandard.frame_header_size(prefix) - len(prefix)),
    ]
    is_last_block = False
    while not is_last_block:
        parts.append(_read_exactly(stream, 3))
        block_header = int.from_bytes(parts[-1], "little")
        is_last_block = block_header & 1
        block_type = block_header >> 1 & 3
        size = block_header >> 3
        parts.append(
            _read_exactly(stream, 1 if block_type == _RLE_BLOCK_TYPE else size)
        )
    has_checksum = prefix[4] & 4
    return b"".join([*parts, _read_exactly(stream, 4 if has_checksum else 0)])


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    decoder = decompressor.decompressobj()
    data = bytearray()
    for start in range(0, len(frame), _DECOMPRESS_CHUNK_BYTES):
        try:
            data += decoder.decompress(frame[start : start + _DECOMPRESS_CHUNK_BYTES])
        except zstandard.ZstdError as error:
            raise CorruptArchiveError(str(error)) from error
        if len(data) > max_bytes:
            raise CorruptArchiveError(
                f"the frame inflates to more than {max_bytes} bytes"
            )
    return bytes(data)


def _build_dictionary_decompressor(frame: bytes) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the optionally compressed dictionary in a skippable frame."""
    data = frame[8:]
    if _parse_magic_number(data) == FRAME_MAGIC:
        data = _decompress(zstandard.ZstdDecompressor(), data, MAX_RECORD_BYTES)
    if _parse_magic_number(data) != DICTIONARY_MAGIC:
        raise CorruptArchiveError("the leading frame holds no dictionary")
    try:
        return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
    except zstandard.ZstdError as error:
        raise CorruptArchiveError(str(error)) from error


def _split_message(data: bytes) -> tuple[str, list[str], bytes]:
    """Split a WARC record or HTTP message into its first line, unfolded header lines and body."""
    head, separator, body = data.partition(HEADER_TERMINATOR)
    if not separator:
        raise CorruptArchiveError("the header does not end")
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\r\n")
    return first_line, lines, body


def _fields(lines: list[str]) -> dict[str, str]:
    """Parse header lines into a dict keyed by lowercase name, comma-joining repeated fields."""
    fields = {}
    for name, _, value in (line.partition(":") for line in lines):
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _verify_digest(expected_digest: str | None, data: bytes) -> None:
    """Verify data against a hex or Base32 digest. Digests with unknown algorithms are skipped."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        )
        if value.rstrip("=") not in encoded_digests:
            raise CorruptArchiveError(
                f"the content does not have the digest {expected_digest}"
            )


def parse_record(data: bytes) -> dict:
    """Parse exactly one WARC record, validating its headers, content length and digests."""
    version, lines, rest = _split_message(data)
    if version not in VERSIONS:
        raise CorruptArchiveError(f"unknown version {version[:20]!r}")
    if not all(":" in line for line in lines):
        raise CorruptArchiveError("a header line is no field")
    headers = _fields(lines)
    record_type = headers.get("warc-type")
    for name in REQUIRED_FIELDS + REQUIRED_BY_TYPE.get(record_type, ()):
        if not headers.get(name):
            raise CorruptArchiveError(f"the field {name} is missing")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise CorruptArchiveError("warc-date is no UTC time")
    block = rest.removesuffix(HEADER_TERMINATOR)
    if len(block) == len(rest) or (headers["content-length"].lstrip("0") or "0") != str(
        len(block)
    ):
        raise CorruptArchiveError(
            "the frame is not one record of the stated content-length"
        )
    _verify_digest(headers.get("warc-block-digest"), block)

    http_headers, payload = None, block
    if block and headers.get("content-type", "").lower().startswith("application/http"):
        http_head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        http_headers = _fields(
            re.split(r"\r?\n", http_head.decode(errors="replace"))[1:]
        )
        payload = b"".join(body)
    if record_type == "revisit":
        payload = None
    elif not headers.keys() & {"warc-truncated", "warc-segment-number"}:
        _verify_digest(headers.get("warc-payload-digest"), payload)
    return {
        "record_type": record_type,
        "record_id": headers["warc-record-id"],
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def scan_archive(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[dict]:
    """Yield each record's frame ``offset`` with its parsed fields, or a ``problem`` if corrupt.

    A corrupt record does not affect later records, but corrupt framing ends the scan.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while frame := _read_next_frame(stream):
            if _parse_magic_number(frame) == DICTIONARY_FRAME_MAGIC:
                decompressor = _build_dictionary_decompressor(frame)
            elif _parse_magic_number(frame) == FRAME_MAGIC:
                try:
                    record = _decompress(decompressor, frame, max_record_bytes)
                    yield {"offset": offset, **parse_record(record)}
                except CorruptArchiveError as error:
                    yield {"offset": offset, "problem": str(error)}
            offset += len(frame)
    except CorruptArchiveError as error:
        yield {"offset": offset, "problem": f"{error}; the rest of the file is unread"}


def _list_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    warcs = (
        file
        for path in paths
        for file in walk_files(path)
        if file[0].endswith(".warc.zst")
    )
    for files in batched(warcs, _BATCH_ROWS):
        yield pa.record_batch(
            list(map(list, zip(*files, strict=True))), ["path", "length"]
        )


def read_archives(
    spark: SparkSession,
    *paths: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Recursively read ``.warc.zst`` files from ``paths`` as one ``RECORD_SCHEMA`` row per record.

    Header names are lowercased. ``payload`` is the body for HTTP messages, null for revisits, and
    the whole block otherwise. Duplicate records are kept. Empty files and folders produce no rows.
    Corrupt data and records larger than ``max_record_bytes`` fail the job, or produce a row with
    ``problem`` set if ``strict=False``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as stream:
                for record in scan_archive(stream, max_record_bytes):
                    if strict and (problem := record.get("problem")):
                        raise CorruptArchiveError(
                            f"{path}, byte {record['offset']}: {problem}"
                        )
                    rows.append({"archive": path, **record})
                    buffered_bytes += len(record.get("payload") or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    # Spark's built-in file sources would skip names that start with an underscore or a dot.
    roots = create_literal_df(
        spark, ([Folder(spark, path).address] for path in paths), "path string"
    )
    files = materialize(roots.mapInArrow(_list_archives, "path string, length long"))
    return repartition_by_size(files).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from the referenced record, or null if that record is missing."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    candidates = records.where(~is_revisit & F.col("record_id").isNotNull())
    originals = candidates.select("record_id", "payload").dropDuplicates(["record_id"])
    revisits = records.where(is_revisit).drop("payload")
    join_key = F.col("headers")["warc-refers-to"]
    resolved = skew_join(revisits, originals, join_key, "left", spread_by=["record_id"])
    return records.where(~is_revisit).unionByName(resolved)
