"""Unpack deliveries into line-aligned blocks that Spark can parse in parallel.

Gzip is not splittable and Spark cannot read tar, so this step runs in Python. It only decompresses
each member, in a single pass with bounded memory, and inspects its first line. The blocks are
written in small row groups, so the much more expensive parsing is distributed across the cluster.
"""

import codecs
import gzip
import re
import tarfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from itertools import chain
from typing import IO, Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanetrust.functions.cells import CELL_PATTERN, QUOTED_PATTERN
from lanetrust.layouts import NEW, OLD
from lanetrust.session import materialize
from lanetrust.sources.landing import iter_content_streams, repartition_for_reading
from lanetrust.steps import measured

SOURCE_COLUMNS = ("source_url", "month_key", "dataset_version", "source_type")
BLOCK_SCHEMA = (
    "source_url string, month_key string, dataset_version string, source_type string, "
    "error string, member string, position int, delimiter string, first_cells array<string>, "
    "has_header boolean, first_line bigint, n_lines int, text string, records array<string>"
)
BLOCK_KEY = ["source_url", "position", "first_line"]
BLOCK_CHARS = 256 * 1024

# Candidate delimiters per layout, in tie-break order.
_DELIMITERS = {NEW: ",;\t", OLD: ";,\t"}
# The first line is treated as a header if any cell contains one of these characters.
_HEADER_CHAR_PATTERN = re.compile("[A-Za-zÄÖÜäöü_ ]")
_BATCH_CHARS = 16 * 1024 * 1024
_BATCH_ROWS = 10_000
# Other errors, such as a storage timeout, do not indicate a corrupt file, so they fail the task.
_CORRUPTION_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error, tarfile.TarError)


@dataclass(frozen=True)
class TextFormat:
    """A source's text format. By default, delimiter and header are inferred from the first line."""

    delimiter: str | None = None
    encoding: str = "utf-8"
    header: Literal["detect", "present", "absent"] = "detect"
    compressed: bool = True
    multiline: bool = False
    """Allow line breaks inside quoted cells. By default every line is one record."""

    def __post_init__(self) -> None:
        if self.delimiter is not None and not re.fullmatch(
            r'[^\w"\n ]', self.delimiter
        ):
            raise ValueError(f"{self.delimiter!r} cannot be a delimiter")
        if self.header not in ("detect", "present", "absent"):
            raise ValueError(f"unknown header handling {self.header!r}")


@dataclass(frozen=True)
class UnpackOptions:
    """Options that control what is extracted from deliveries.

    ``formats`` maps URL patterns such as ``*/2021_03/*`` to formats; the first match applies.
    ``wanted`` filters archive members by name. With ``heads_only``, each member yields only the
    metadata of its first block; the whole member is still checked for corruption.
    """

    formats: Mapping[str, TextFormat] = field(default_factory=dict)
    wanted: Callable[[str], bool] | None = None
    heads_only: bool = False
    block_chars: int = BLOCK_CHARS

    def format_of(self, url: str) -> TextFormat:
        matching = (
            fmt for pattern, fmt in self.formats.items() if fnmatchcase(url, pattern)
        )
        return next(matching, TextFormat())


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on a truncated or corrupt header, which tarfile otherwise treats as end of archive."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return tarfile.TarInfo.fromtarfile(archive)
        except tarfile.EOFHeaderError:
            raise
        except tarfile.HeaderError as error:
            raise tarfile.ReadError(f"{error} at byte {archive.offset}") from error


def _iter_remaining_chunks(stream: IO[bytes]) -> Iterator[bytes]:
    return iter(lambda: stream.read(BLOCK_CHARS), b"")


def _iter_members(
    file: IO[bytes], layout: str, fmt: TextFormat
) -> Iterator[tuple[str, IO[bytes]]]:
    """Yield the member name and byte stream of each text file in a delivery, in archive order."""
    if not file.peek(1):
        raise EOFError("the file is empty")
    stream = gzip.GzipFile(fileobj=file, mode="rb") if fmt.compressed else file
    if layout == OLD:
        yield "", stream
        return
    tar_options = {"tarinfo": _StrictTarInfo, "encoding": "utf-8", "errors": "replace"}
    with tarfile.open(fileobj=stream, mode="r|", **tar_options) as archive:
        for member in archive:
            name = member.name.lower()
            if member.isfile() and name.endswith((".csv", ".csv.gz")):
                raw = archive.extractfile(member)
                is_gzipped = name.endswith(".gz")
                yield member.name, (
                    gzip.GzipFile(fileobj=raw, mode="rb") if is_gzipped else raw
                )
        # Reading to EOF also triggers gzip's checksum verification.
        if any(chunk.strip(b"\0") for chunk in _iter_remaining_chunks(archive.fileobj)):
            raise tarfile.ReadError("data follows the end of the archive")


def _iter_line_chunks(stream: IO[bytes], fmt: TextFormat, size: int) -> Iterator[str]:
    """Yield chunks of whole lines with their original endings. Only the last may lack a newline."""
    buffer = []
    for chunk in codecs.iterdecode(
        iter(lambda: stream.read(size), b""), fmt.encoding, "replace"
    ):
        lines, newline, remainder = chunk.rpartition("\n")
        if newline:
            yield "".join([*buffer, lines, newline])
            buffer = []
        buffer.append(remainder)
    if last_line := "".join(buffer):
        yield last_line


def _iter_line_blocks(chunks: Iterable[str]) -> Iterator[tuple[str, dict]]:
    """Yield the first line and a block for each chunk, with line endings normalized to LF."""
    for chunk in chunks:
        text = chunk.replace("\r\n", "\n").removesuffix("\n")
        yield text.partition("\n")[0], {"text": text, "n_lines": text.count("\n") + 1}


def _iter_record_blocks(
    chunks: Iterable[str], delimiter: str
) -> Iterator[tuple[str, dict]]:
    """Yield the first record and a block for the records that end in each chunk.

    A record with an unclosed quote carries over to the next chunk. As elsewhere, a quote opens a
    quoted value only at the start of a cell. Continuation lines are matched with a quote prepended,
    so each line is scanned once, however many lines its cell spans.
    """
    cell_pattern = rf'(?:"(?:[^"]++|"")*+"|(?!"))[^\{delimiter}]*+'
    ends_unquoted = re.compile(
        rf"{cell_pattern}(?:\{delimiter}{cell_pattern})*+"
    ).fullmatch
    pending_lines = []
    for chunk in chunks:
        records = []
        for line in re.findall(r"[^\n]*\n|[^\n]+", chunk):
            if ends_unquoted(f'"{line}' if pending_lines else line):
                last_line = (
                    line[:-1].removesuffix("\r") if line.endswith("\n") else line
                )
                records.append("".join([*pending_lines, last_line]))
                pending_lines = []
            else:
                pending_lines.append(line)
        if records:
            yield records[0], {"records": records, "n_lines": len(records)}
    if pending_lines:
        raise EOFError("the text ends inside a quoted cell")


def _resolve_delimiter(sample: str, layout: str, fmt: TextFormat) -> str:
    """Return the configured delimiter, or else the most frequent candidate in the first record."""
    if fmt.multiline:
        sample = re.sub('"[^"]*"?', "", sample)
    return fmt.delimiter or max(
        _DELIMITERS[layout], key=sample.partition("\n")[0].count
    )


def _parse_first_line(line: str, delimiter: str, fmt: TextFormat) -> dict:
    raw_cells = (
        re.findall(CELL_PATTERN.format("\\" + delimiter), delimiter + line)
        if line
        else []
    )
    cells = [
        re.sub(
            QUOTED_PATTERN, lambda match: match[1].replace('""', '"') + match[2], cell
        ).strip()
        for cell in raw_cells
    ]
    header_detected = fmt.header == "detect" and any(
        map(_HEADER_CHAR_PATTERN.search, cells)
    )
    has_header = header_detected or fmt.header == "present"
    return {"delimiter": delimiter, "first_cells": cells, "has_header": has_header}


def _unpack_member(
    stream: IO[bytes], layout: str, fmt: TextFormat, options: UnpackOptions
) -> Iterator[dict]:
    chunks = _iter_line_chunks(stream, fmt, options.block_chars)
    if (first_chunk := next(chunks, None)) is None:
        yield {"n_lines": 0}
        return
    delimiter = _resolve_delimiter(first_chunk, layout, fmt)
    chunks = chain([first_chunk], chunks)
    header_info, first_line_number = {}, 1
    for line, block in (
        _iter_record_blocks(chunks, delimiter)
        if fmt.multiline
        else _iter_line_blocks(chunks)
    ):
        header_info = header_info or _parse_first_line(line, delimiter, fmt)
        if options.heads_only:
            yield dict(header_info, first_line=1)
            return
        yield dict(header_info, first_line=first_line_number, **block)
        first_line_number += block["n_lines"]


def _unpack_delivery(
    source: dict, file: IO[bytes], options: UnpackOptions
) -> Iterator[dict]:
    layout = source["dataset_version"]
    fmt = options.format_of(source["source_url"])
    try:
        for position, (member, stream) in enumerate(_iter_members(file, layout, fmt)):
            if layout == OLD or options.wanted is None or options.wanted(member):
                metadata = dict(source, member=member, position=position)
                yield from (
                    metadata | row
                    for row in _unpack_member(stream, layout, fmt, options)
                )
            for _ in _iter_remaining_chunks(
                stream
            ):  # Detect corruption in skipped data too.
                pass
    except _CORRUPTION_ERRORS as error:
        yield dict(source, error=f"{type(error).__name__}: {error}")


def build_unpack_plan(
    deliveries: DataFrame, options: UnpackOptions = UnpackOptions()
) -> DataFrame:
    """Build the lazy plan for ``unpack``. Every action on it decompresses the deliveries again."""
    schema = StructType.fromDDL(BLOCK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_chars = [], 0
        for batch in batches:
            sources = batch.select(SOURCE_COLUMNS).to_pylist()
            for source, file in zip(sources, iter_content_streams(batch), strict=True):
                for row in _unpack_delivery(source, file, options):
                    rows.append(row)
                    buffered_chars += len(row.get("text", "")) + sum(
                        map(len, row.get("records", ()))
                    )
                    if buffered_chars >= _BATCH_CHARS or len(rows) == _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    input_column = "path" if "path" in deliveries.columns else "content"
    return (
        repartition_for_reading(deliveries)
        .select(*SOURCE_COLUMNS, input_column)
        .mapInArrow(unpack_batches, schema)
    )


def unpack(
    deliveries: DataFrame, options: UnpackOptions = UnpackOptions()
) -> DataFrame:
    """Unpack deliveries and materialize one ``BLOCK_SCHEMA`` row per block of lines.

    ``position`` is the member's index in the delivery, and ``first_line`` is the block's starting
    line number in that member. An empty member yields one row with no lines and a null
    ``first_line``. In multiline formats, a block has ``records`` instead of ``text``, and each
    record counts as one line.

    A delivery that is empty or cannot be fully unpacked ends with a row that has ``error`` set.
    Its earlier blocks must be discarded; see ``filter_readable``. Storage is columnar, so queries
    on errors, headers and line counts do not read the text.
    """
    with measured("unpacked_blocks", build_unpack_plan(deliveries, options)) as blocks:
        return materialize(blocks)


def filter_readable(blocks: DataFrame) -> DataFrame:
    """Drop all blocks of failed deliveries. Their URLs are materialized to get a size estimate."""
    failed_urls = materialize(blocks.where("error IS NOT NULL").select("source_url"))
    return blocks.join(failed_urls, "source_url", "anti")


def explode_lines(blocks: DataFrame) -> DataFrame:
    """Return one row per ``line``, with its ``line_number`` in the member and the block metadata."""
    metadata_columns = [
        name for name in blocks.columns if name not in ("text", "records")
    ]
    explode_expr = r"posexplode(coalesce(records, split(text, '\n'))) AS (place, line)"
    lines = blocks.selectExpr(*metadata_columns, explode_expr)
    return lines.selectExpr(
        *metadata_columns, "first_line + place AS line_number", "line"
    )
