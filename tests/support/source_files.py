"""Builders for small synthetic source files and a pure-Python reference parser."""

import csv
import gzip
import io
import re
import tarfile
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from lanetrust.layouts import SOURCE_FORMATS, Field, SourceFormat
from lanetrust.tables import LANDING_FILES
from tests.support.rows import frame

BERLIN = ZoneInfo("Europe/Berlin")
OLD_HEADER = "detid_15;tag;stunde;qualitaet;qkfz;vkfz;qpkw;vpkw;qlkw;vlkw"
NEW_HEADER = "Datum;Stunde;qkfz;vkfz;qpkw;vpkw;qlkw;vlkw"


def gzip_text(text: str | bytes) -> bytes:
    return gzip.compress(text.encode() if isinstance(text, str) else text, mtime=0)


def archive(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as tar:
        for name, text in members.items():
            content = text.encode() if isinstance(text, str) else text
            entry = tarfile.TarInfo(name)
            entry.size = len(content)
            tar.addfile(entry, io.BytesIO(content))
    return gzip_text(buffer.getvalue())


def make_delivery(
    delivery_number: int,
    file_name: str,
    month: str,
    source_format: SourceFormat,
    content: bytes,
    **overrides,
) -> dict:
    return {
        "delivery_id": delivery_number,
        "source_url": f"https://files.example/{month}/{file_name}",
        "month_key": month,
        "dataset_version": source_format.layout,
        "source_type": source_format.source_type,
        "fetched_at": datetime(2025, 1, 1, tzinfo=UTC)
        + timedelta(delivery_number, microseconds=delivery_number),
        "etag": None,
        "last_modified": None,
        "content": content,
    } | overrides


def make_deliveries_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, LANDING_FILES, rows)


@dataclass
class SourceText:
    source: dict
    member: str
    delimiter: str
    lines: list[list[str]]

    @property
    def kind(self) -> SourceFormat:
        return get_source_kind(self.source)


def get_source_kind(source: dict) -> SourceFormat:
    name = f"{source['dataset_version']}_{source['source_type']}"
    return next(
        source_format for source_format in SOURCE_FORMATS if source_format.name == name
    )


def get_latest_deliveries(sources: list[dict]) -> list[dict]:
    sorted_sources = sorted(sources, key=lambda source: source["delivery_id"])
    latest_by_url = {source["source_url"]: source for source in sorted_sources}
    return [latest_by_url[url] for url in sorted(latest_by_url)]


def read_source_texts(source: dict) -> list[SourceText] | None:
    """Return a delivery's parsed CSV files sorted by member name, or None if it is unreadable."""
    if not source["content"]:
        return None
    try:
        contents = {"": gzip.decompress(source["content"])}
        if source["dataset_version"] == "new":
            tar = tarfile.open(fileobj=io.BytesIO(contents.pop("")), mode="r:")
            for entry in tar.getmembers():
                if suffix_match := entry.isfile() and re.search(
                    r"(?i)\.csv(\.gz)?$", entry.name
                ):
                    member_bytes = tar.extractfile(entry).read()
                    contents[entry.name] = (
                        gzip.decompress(member_bytes)
                        if suffix_match[1]
                        else member_bytes
                    )
    except (OSError, EOFError, zlib.error, tarfile.TarError):
        return None
    texts = []
    for member, content in sorted(contents.items()):
        lines = re.split("\r?\n", content.decode(errors="replace"))
        lines = lines if lines[-1] else lines[:-1]
        delimiter_priority = ",;\t" if source["dataset_version"] == "new" else ";,\t"
        char_counts = Counter(lines[0] if lines else "")
        delimiter = sorted(delimiter_priority, key=lambda char: -char_counts[char])[0]
        parsed_rows = [next(csv.reader([line], delimiter=delimiter)) for line in lines]
        texts.append(
            SourceText(
                source,
                member,
                delimiter,
                [[c.strip() for c in row] for row in parsed_rows],
            )
        )
    return texts


def iter_source_texts(sources: list[dict]) -> Iterator[SourceText]:
    return (
        text
        for source in get_latest_deliveries(sources)
        for text in read_source_texts(source) or []
        if text.lines
    )


def raw_rows(sources: list[dict]) -> list[dict]:
    rows = []
    for source in get_latest_deliveries(sources):
        uncompressed_texts = [
            text
            for text in read_source_texts(source) or []
            if not text.member.lower().endswith(".gz")
        ]
        source_rows = []
        for member_index, text in enumerate(uncompressed_texts, 1):
            first_line = text.lines[0] if text.lines else []
            has_header = bool(re.search("[A-Za-zÄÖÜäöü_ ]", "".join(first_line)))
            column_names = [
                (has_header and name) or f"col_{n}"
                for n, name in enumerate(first_line, 1)
            ]
            detector, underscore, variant = text.member.split("/")[-1][:-4].partition(
                "_"
            )
            for row_number, line in enumerate(text.lines[has_header:], 1):
                provenance = {
                    "archive_member": text.member,
                    "member_index": member_index,
                    "row_in_member": row_number,
                    "detector_id": detector,
                    "detector_variant": variant if underscore else None,
                }
                payload = dict(
                    zip(column_names, line + [None] * len(column_names), strict=False)
                )
                source_rows.append(
                    source | (provenance if text.member else {}) | {"payload": payload}
                )
        rows += [
            row | {"row_number": row_number}
            for row_number, row in enumerate(source_rows, 1)
        ]
    return rows


def resolve_column(field: Field, header: list[str]) -> tuple[str, int | None]:
    """Match a field to a header column and return the match type and column index."""
    column_names = [re.sub("[ _]", "", name.lower()) for name in header]
    aliases = [alias.replace("_", "") for alias in field.aliases]
    candidates = [
        (name != alias, alias_rank, index, name)
        for alias_rank, alias in enumerate(aliases)
        for index, name in enumerate(column_names)
        if name.startswith(alias)
    ]
    if not candidates:
        return "none", None
    is_prefix, _, _, matched_name = min(candidates)
    last_index = max(
        index for index, name in enumerate(column_names) if name == matched_name
    )
    return "prefix" if is_prefix else "exact", last_index


def typed(cell: str | None, field: Field, layout: str) -> object:
    if cell is None or cell.lower() in ("", "nan"):
        return None
    try:
        if field.type in ("int", "bigint"):
            decimal_separators = ".," if layout == "new" else "."
            int_match = re.fullmatch(f"(-?[0-9]+)([{decimal_separators}]0+)?", cell)
            bound = 2 ** (31 if field.type == "int" else 63)
            return (
                int(int_match[1])
                if int_match and -bound <= int(int_match[1]) < bound
                else None
            )
        if field.type == "date":
            iso_date = re.sub(r"^(..)\.(..)\.(....)$", r"\3-\2-\1", cell)
            return (
                date.fromisoformat(iso_date)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", iso_date)
                else None
            )
        if field.type == "timestamp":
            timestamp = datetime.fromisoformat(
                cell if cell[10:11] in ("T", " ") else ""
            )
            zone = timestamp.tzinfo or (UTC if field.name == "utc" else BERLIN)
            return timestamp.replace(tzinfo=zone).astimezone(UTC)
        if field.type == "string":
            return cell
        number = Decimal(cell.replace(",", ".")).quantize(
            Decimal("0.000001"), ROUND_HALF_UP
        )
        return number if abs(number) < 10**6 else None
    except (ValueError, ArithmeticError):
        return None


def iter_field_cells(text: SourceText) -> Iterator[dict[Field, str | None]]:
    column_indexes = {
        field: resolve_column(field, text.lines[0])[1] for field in text.kind.fields
    }
    for line in filter(None, text.lines[1:]):
        yield {
            field: dict(enumerate(line)).get(index)
            for field, index in column_indexes.items()
        }


def header_report(sources: list[dict]) -> list[dict]:
    rows = []
    for text in iter_source_texts(sources):
        for field in text.kind.fields:
            match_type, column_index = resolve_column(field, text.lines[0])
            row = {
                "source_url": text.source["source_url"],
                "member": text.member,
                "field": field.name,
                "delimiter": {",": "comma", ";": "semicolon", "\t": "tab"}[
                    text.delimiter
                ],
                "match_type": match_type,
            }
            if column_index is not None:
                row |= {
                    "column_number": column_index + 1,
                    "header": text.lines[0][column_index],
                }
            rows.append(row)
    return rows


def cleansing_report(sources: list[dict]) -> list[dict]:
    report = {}
    for text in iter_source_texts(sources):
        for cells in iter_field_cells(text):
            for field, cell in cells.items():
                key = (text.source["month_key"], text.kind.name, field.name)
                counts = report.setdefault(
                    key, Counter(n_typed=0, n_blank=0, n_absent=0, n_invalid=0)
                )
                if cell is None:
                    metric = "n_absent"
                elif cell.lower() in ("", "nan"):
                    metric = "n_blank"
                else:
                    is_invalid = typed(cell, field, text.kind.layout) is None
                    metric = "n_invalid" if is_invalid else "n_typed"
                counts.update(["n_lines", metric])
    return [
        dict(counts, month_key=m, kind=k, field=f)
        for (m, k, f), counts in report.items()
    ]


def get_rejected_months(sources: list[dict], source_format: SourceFormat) -> set[str]:
    time_fields = [
        field
        for field in source_format.fields
        if field.name in (source_format.date, source_format.hour)
    ]
    rejected_months = set()
    for source in (
        source
        for source in get_latest_deliveries(sources)
        if get_source_kind(source) is source_format
    ):
        texts = read_source_texts(source)
        header = texts[0].lines[:1] if texts and source_format.layout == "old" else []
        if texts is None or any(
            resolve_column(f, line)[1] is None for line in header for f in time_fields
        ):
            rejected_months.add(source["month_key"])
    return rejected_months


def reference_staged_rows(
    sources: list[dict], source_format: SourceFormat
) -> list[dict]:
    rejected_months = get_rejected_months(sources, source_format)
    rows_by_key = {}
    for text in iter_source_texts(
        [source for source in sources if get_source_kind(source) is source_format]
    ):
        month = text.source["month_key"]
        url = text.source["source_url"]
        for cells in iter_field_cells(text) if month not in rejected_months else ():
            row = {
                field.name: typed(cell, field, source_format.layout)
                for field, cell in cells.items()
            }
            row |= {"month_key": month, "source_file": url}
            day = row[source_format.date]
            hour = row[source_format.hour]
            if day is None or f"{day:%Y_%m}" != month or hour not in range(24):
                continue
            if source_format.layout == "new":
                detector_name = re.sub(r"(?i)^.*/|\.csv(\.gz)?$", "", text.member)
                lane_match = re.search(r"(?i)det([0-9]+)$", detector_name)
                fallback_ts = datetime.combine(day, time(hour), BERLIN).astimezone(UTC)
                row |= {
                    "det_name_alt": detector_name,
                    "det_index": int(lane_match[1]) if lane_match else 0,
                    "local_time": row["local_time"] or row["utc"] or fallback_ts,
                    "source_file": f"{url}#{text.member}",
                }
            if row[source_format.key] is not None:
                rows_by_key.setdefault((row[source_format.key], day, hour), []).append(
                    row
                )
    return [
        sorted(
            rows,
            key=lambda row: sum(
                row[name] is not None for name in source_format.measures
            ),
        )[-1]
        for rows in rows_by_key.values()
    ]
