"""Tests for multiline quoted CSV fields and snapshots that contain them. All data is synthetic."""

import csv
import io
from datetime import date
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st

from lanetrust import tables
from lanetrust.layouts import OLD
from lanetrust.plans.master import stage_snapshots
from lanetrust.sources.unpack import TextFormat, UnpackOptions, _unpack_member, unpack
from tests.support.compare import collect_sorted
from tests.support.rows import utc
from tests.support.source_files import gzip_text

MULTILINE_FORMAT = TextFormat(multiline=True)


def parse_csv(text: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text, newline=""), delimiter=";"))


@given(
    st.lists(
        st.lists(st.text('a;"\r\n\\ü ', max_size=6), min_size=2, max_size=3), min_size=1
    ),
    st.integers(1, 40),
    st.booleans(),
)
def test_record_boundaries_match_csv_module_for_any_block_size(
    rows, block_size, trailing_newline
):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, delimiter=";").writerows(rows)
    text = (
        buffer.getvalue()
        if trailing_newline
        else buffer.getvalue().removesuffix("\r\n")
    )
    blocks = _unpack_member(
        io.BytesIO(text.encode()),
        OLD,
        MULTILINE_FORMAT,
        UnpackOptions(block_chars=block_size),
    )
    numbered_records = [
        pair
        for block in blocks
        for pair in enumerate(block["records"], block["first_line"])
    ]
    assert [
        (number, *parse_csv(record)) for number, record in numbered_records
    ] == list(enumerate(rows, 1))


def test_stage_snapshots_casts_columns_and_overwrites_by_source_file(
    warehouse, tmp_path
):
    def collect_master_rows(*columns: str) -> list[tuple]:
        return collect_sorted(warehouse.read(tables.DETECTOR_MASTER), *columns)

    snapshots_dir = tmp_path / "snapshots"
    snapshots_dir.mkdir()
    record = '7;" new loop;\r\nsee ""plan"" \\ 2\n";13,4;01.02.2020;2024-01-01T00:00Z\n'
    header = "\N{BOM}DET_ID15;Kommentar;LAENGE_WGS84;Inbetriebnahme;ingested_at\n"
    blank_and_null_lines = "\n;NaN;x;;2024-01-02 01:00\n"
    (snapshots_dir / "_january.csv").write_bytes(
        f"{header}{record}{record}{blank_and_null_lines}".encode()
    )
    (snapshots_dir / "february.csv.gz").write_bytes(gzip_text("det_id15\n8"))
    for _ in range(2):
        run = stage_snapshots(str(snapshots_dir), warehouse)
        expected_comment = 'new loop;\r\nsee "plan" \\ 2'
        assert collect_master_rows(
            "det_id15", "kommentar", "laenge_wgs84", "inbetriebnahme", "ingested_at"
        ) == [
            (None, None, None, None, utc("2024-01-02")),
            *[
                (
                    7,
                    expected_comment,
                    Decimal("13.4"),
                    date(2020, 2, 1),
                    utc("2024-01-01"),
                )
            ]
            * 2,
            (8, None, None, None, run.started_at),
        ]

    updates_dir = tmp_path / "later"
    updates_dir.mkdir()
    (updates_dir / "_january.csv").write_text("det_id15\n6\n")
    (updates_dir / "february.csv.gz").write_bytes(
        gzip_text('det_id15;kommentar\n9;ok\n9;"cut off')
    )
    (updates_dir / "notes.txt").write_text("no snapshot\nat all")
    run = stage_snapshots(str(updates_dir), warehouse)
    assert run.status == "failed" and run.notes.startswith("february.csv.gz: EOFError")
    assert collect_master_rows("det_id15") == [(6,), (8,)]
