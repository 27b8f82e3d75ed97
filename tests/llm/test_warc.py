"""Tests for reading and writing WARC archives, using synthetic pages, records and corruption."""

import base64
import hashlib
import io
import random
import struct
from pathlib import Path

import pytest
import zstandard

from lanetrust.llm import queries
from lanetrust.llm.warc import read_archives, resolve_revisits, scan_archive
from lanetrust.llm.warc_writer import ArchiveOptions, page_id, write_archives
from lanetrust.session import create_literal_df
from tests.llm.corpus import make_text, read_sample_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows, run_sql, collect_sorted

PAGES_SCHEMA = "page_id long, url string, html string"
COMPRESS = zstandard.ZstdCompressor(write_checksum=True).compress


def record(block: bytes = b"hello", **overrides: object) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2024-01-02T03:04:05Z",
        "WARC-Target-URI": "http://a.test/",
        "Content-Length": len(block),
    } | {name.replace("_", "-"): value for name, value in overrides.items()}
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.0\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"


def make_skippable_frame(data: bytes, magic: int = 0x184D2A5D) -> bytes:
    return struct.pack("<II", magic, len(data)) + data


def scan_payloads(*frames: bytes) -> list:
    rows = scan_archive(io.BytesIO(b"".join(frames)))
    return [row.get("problem") or row["payload"] for row in rows]


@pytest.mark.parametrize("pack", [bytes, COMPRESS])
def test_loads_compressed_and_uncompressed_dictionaries(pack):
    blocks = [make_text(40, n % 7).encode() + bytes([n]) for n in range(100)]
    dictionary = zstandard.train_dictionary(2048, list(map(record, blocks)))
    frames = list(
        map(
            zstandard.ZstdCompressor(dict_data=dictionary).compress, map(record, blocks)
        )
    )
    extension = make_skippable_frame(b"to be ignored", 0x184D2A50)
    assert (
        scan_payloads(
            make_skippable_frame(pack(dictionary.as_bytes())),
            frames[0],
            extension,
            *frames[1:],
        )
        == blocks
    )
    assert "Dictionary mismatch" in scan_payloads(frames[0])[0]


def test_reads_all_block_types_in_frames_without_content_size():
    blocks = [
        random.Random(1).randbytes(400_000),
        b"a" * 400_000,
        b"",
        b"\r\n\r\nWARC/1.0\r\n\r\n",
    ]
    compress = zstandard.ZstdCompressor(write_content_size=False).compress
    assert scan_payloads(*(compress(record(block)) for block in blocks)) == blocks


def test_parses_folded_and_repeated_headers_and_base32_digests():
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    frame = COMPRESS(record(WARC_Block_Digest=digest, Note="a\r\n\tb\r\nnote: c"))
    (row,) = scan_archive(io.BytesIO(frame))
    assert (row["headers"]["note"], row["payload"]) == ("a b, c", b"hello")


@pytest.mark.parametrize(
    ("frame", "problem"),
    [
        (COMPRESS(record(Content_Length=4)), "content-length"),
        (COMPRESS(record(Content_Length="+5")), "content-length"),
        (COMPRESS(record()[:-2]), "content-length"),
        (COMPRESS(record() + record()), "not one record"),
        (COMPRESS(record(WARC_Record_ID=None)), "warc-record-id is missing"),
        (COMPRESS(record(WARC_Type="revisit")), "warc-profile is missing"),
        (COMPRESS(record(WARC_Date="yesterday")), "warc-date"),
        (COMPRESS(record(Note="a\r\nno field")), "no field"),
        (COMPRESS(record(WARC_Payload_Digest="sha256:00")), "digest"),
        (COMPRESS(record().replace(b"WARC/1.0", b"WARC/9.9")), "version"),
        (COMPRESS(b"WARC/1.0"), "does not end"),
        (COMPRESS(record())[:-4] + b"oops", "checksum"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_is_reported_without_affecting_other_records(frame, problem):
    before, error, after = scan_payloads(
        COMPRESS(record(b"1")), frame, COMPRESS(record(b"3"))
    )
    assert (before, after) == (b"1", b"3") and problem in error


@pytest.mark.parametrize(
    "rest", [COMPRESS(record())[:-1], b"junk", make_skippable_frame(b"no dictionary")]
)
def test_invalid_framing_stops_scan_and_reports_error(rest):
    payload, error = scan_payloads(COMPRESS(record()), rest)
    assert payload == b"hello" and "the rest of the file is unread" in error


def test_corrupt_archive_fails_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a b.warc.zst").write_bytes(COMPRESS(record()) + b"junk")
    (tmp_path / "empty.warc.zst").touch()
    with pytest.raises(Exception, match="a b.warc.zst, byte"):
        read_archives(spark, str(tmp_path)).count()
    records_df = read_archives(spark, str(tmp_path), strict=False)
    assert collect_sorted(records_df, "offset", "record_type") == [
        (0, "resource"),
        (len(COMPRESS(record())), None),
    ]


def test_reads_hidden_files_and_directories(spark, tmp_path):
    (tmp_path / "_more").mkdir()
    names = [".c.warc.zst", "_b.warc.zst", "_more/d.warc.zst", "a.warc.zst"]
    for name in [*names, "notes.txt"]:
        (tmp_path / name).write_bytes(COMPRESS(record(name.encode())))
    assert collect_sorted(read_archives(spark, str(tmp_path)), "payload") == [
        *zip(map(str.encode, names))
    ]
    assert read_archives(spark, f"{tmp_path}/_b.warc.zst").count() == 1


def test_frame_exceeding_decompression_limit_does_not_affect_other_records():
    frames = COMPRESS(record(bytes(10**6))) + COMPRESS(record())
    oversized_row, valid_row = scan_archive(io.BytesIO(frames), max_record_bytes=10**5)
    assert "inflates" in oversized_row["problem"] and valid_row["payload"] == b"hello"


def test_pages_round_trip_through_multiple_archives_with_dictionaries(
    spark, sample, tmp_path
):
    rows = [tuple(row.values()) for row in read_sample_rows(sample, "pages")]
    rows += [
        (-5, "http://a.test/é \r\nWARC-Type: x", rows[0][2]),
        (-4, None, "é" * 3_000_000),
    ]
    pages_df = create_literal_df(spark, rows, PAGES_SCHEMA).coalesce(2)
    files = write_archives(
        pages_df, str(tmp_path), options=ArchiveOptions(file_bytes=50_000)
    ).collect()
    assert len(files) > 2 and sum(file.records for file in files) == len(rows)
    assert {path.read_bytes()[:4] for path in Path(tmp_path).iterdir()} == {
        make_skippable_frame(b"")[:4]
    }

    records_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    records_df = records_df.withColumns(
        {
            "page_id": page_id(records_df.record_id),
            "html": records_df.payload.cast("string"),
        }
    )
    assert collect_sorted(records_df, "page_id", "html") == sorted(
        (row[0], row[2]) for row in rows
    )
    assert collect_sorted(
        records_df.filter("page_id <= 0"), "page_id", "record_type", "url"
    )[:2] == [
        (-5, "response", "http://a.test/%C3%A9%20%0D%0AWARC-Type:%20x"),
        (-4, "response", "about:blank"),
    ]


def test_handles_revisits_nulls_duplicate_rows_and_conflicting_columns(spark, tmp_path):
    large_html, small_html = "é" * 50, "x" * 99
    cases = [
        (None, large_html, "revisit", 1),
        (1, large_html, "response", None),
        (1, large_html, "response", None),
        (2, large_html, "revisit", 1),
        (3, small_html, "response", None),
        (4, small_html, "response", None),
        (5, None, "response", None),
        (6, "", "response", None),
    ]
    pages_df = create_literal_df(
        spark, [(row_id, None, html) for row_id, html, *_ in cases], PAGES_SCHEMA
    )
    with_conflicting_columns(pages_df, "payload", "digest", "original").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    index_df = queries.page_archive(spark, str(tmp_path))
    payloads = [(html or "").encode() for _, html, *_ in cases]
    assert collect_sorted(index_df, *index_df.columns) == [
        (row_id, len(payload), hashlib.sha256(payload).hexdigest(), *expected)
        for payload, (row_id, _, *expected) in zip(payloads, cases, strict=True)
    ]


def test_sample_archive_index_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.page_archive(spark, sample), run_sql(queries.PAGE_ARCHIVE_SQL, sample)
    )


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(
        create_literal_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/new"
    ).isEmpty()
    assert read_archives(spark, f"{tmp_path}/new").isEmpty()
