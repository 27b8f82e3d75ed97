"""Generate a small synthetic dataset with many ties, nulls, extreme values and DST transitions."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from zoneinfo import ZoneInfo

from lanetrust import tables
from lanetrust.layouts import (
    NEW_DETECTORS,
    OLD_CROSS_SECTIONS,
    OLD_DETECTORS,
    SourceFormat,
)
from tests.support.rows import line, utc, write_table

_OLD_DAYS = [
    "2022-03-27",
    "2022-10-30",
    "2022-10-31",
    "2022-12-01",
    "2022-12-31",
    "2023-01-01",
]
_NEW_DAYS = [
    *_OLD_DAYS[-2:],
    "2023-01-31",
    "2023-02-01",
    "2023-02-28",
    "2023-03-01",
    "2023-03-26",
]
_NEW_DAYS += ["2023-10-29", *(f"2023-02-{day}" for day in range(10, 22))]
_NAMES = ["A", "A", "A", "B", "B", "C", "a", "A ", "Ä", "twin", "renamed", "orphan"]
_STREETS = [None, "", "Ufer", "ufer", "Ufer ", "Süd", "Süd", "\U0001f6a6", "Ｕfer"]
_RATES = [
    None,
    *map(Decimal, ["0", "0", "0", "0.000001", "0.05", "0.1", "0.15", "0.4", "1"]),
]


def write_adversarial_dataset(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    rows_by_table = {
        tables.READINGS[NEW_DETECTORS]: _generate_readings(
            rng, NEW_DETECTORS, _NAMES, _NEW_DAYS, 5000
        ),
        tables.READINGS[OLD_DETECTORS]: _generate_readings(
            rng, OLD_DETECTORS, [None, -1, 0, 1, 1, 2, 2, 3, 6, 2**62], _OLD_DAYS, 1200
        ),
        tables.READINGS[OLD_CROSS_SECTIONS]: _generate_readings(
            rng,
            OLD_CROSS_SECTIONS,
            [None, "M", "M", "N", "m", "lonely"],
            _OLD_DAYS,
            500,
        ),
        tables.QA_HISTORY: _generate_features(rng),
        **_generate_master_data(rng),
        **_generate_logs(rng),
    }
    for table, rows in rows_by_table.items():
        rng.shuffle(rows)
        write_table(output_dir, table, rows)


def _generate_readings(
    rng: random.Random,
    source_format: SourceFormat,
    keys: list,
    days: list[str],
    count: int,
) -> list[dict]:
    rows = []
    for i in range(count):
        day = rng.choice(days)
        hour = rng.choice([0, 0, 1, 1, 2, 2, 3, 3, 23, 23, 24, -1, None])
        row = line(source_format, (i - count // 2) * 2**48, rng.choice(keys), day, hour)
        for column in source_format.traffic:
            row[column] = rng.choice([None, None, -1, 0, 0, 7, 64, 320, 640, 2**31 - 1])
        for column in source_format.quality:
            row[column] = rng.choice([None, Decimal("0.5"), Decimal("-999999.999999")])
        next_month_start = (
            date.fromisoformat(day).replace(day=28) + timedelta(4)
        ).replace(day=1)
        delay = timedelta(rng.choice([1, 3, 3, 60]), microseconds=rng.choice([-1, 0]))
        row["ingested_at"] = utc(str(next_month_start)) + delay
        local_ts = datetime.combine(
            row[source_format.date], time((hour or 0) % 24), ZoneInfo("Europe/Berlin")
        )
        utc_ts = local_ts.astimezone(ZoneInfo("UTC"))
        offsets = [0, 0, 0, 60, -60, 30, 1440]
        timestamps = [
            None,
            None,
            utc("1970-01-01"),
            *(utc_ts + timedelta(minutes=m) for m in offsets),
        ]
        row |= {
            "utc": rng.choice(timestamps),
            "local_time": rng.choice([None, *timestamps]),
        }
        if rng.random() < 0.04:
            row[source_format.date] = rng.choice([None, date(1969, 12, 31)])
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def _generate_features(rng: random.Random) -> list[dict]:
    hours = {
        utc(day) + timedelta(hours=h)
        for day in _OLD_DAYS + _NEW_DAYS
        for h in range(-2, 24)
    }
    return [
        {
            "det_id15": detector_id,
            "ts_utc": hour,
            "run_id": run_id,
            "row_count": rng.choice([None, 3, 3, 4, 5, 6, 900]),
            "missing_rate": rng.choice(_RATES),
            "duplicate_rate": None if detector_id == 2 else rng.choice(_RATES),
            "freshness_lag_h": (
                None if hour.month == 10 else rng.choice([None, -3, 0, 1, 10, 99])
            ),
            "created_at": utc("2024-01-01")
            + timedelta(run_id == "B" and hour.month == 3),
        }
        for hour in sorted(hours)
        for detector_id, coverage in {
            0: 0.9,
            1: 0.97,
            2: 0.9,
            3: 0.1,
            4: 0.5,
            99: 0.1,
        }.items()
        for run_id in ("B", "a")
        if rng.random() < coverage
    ]


def _generate_master_data(rng: random.Random) -> dict:
    coordinates = [None, Decimal("0"), Decimal("-0.5"), Decimal("13.400001")]
    names_by_id = {
        1: ["A"],
        2: ["B", None],
        3: ["renamed"],
        6: ["six"],
        7: ["Ä"],
        8: ["Ä"],
        9: ["a"],
    }
    master_rows = [
        {
            "det_id15": detector_id,
            "det_name_alt": rng.choice(names_by_id.get(detector_id, ["nobody"])),
            "mq_id15": rng.choice([None, 1, 20, 21, 22]),
            "mq_kurzname": rng.choice([None, "M", "new", "new"]),
            "strasse": rng.choice(_STREETS[1:] if detector_id in (1, 2) else _STREETS),
            "richtung": rng.choice([None, "Nord"]),
            "spur": rng.choice([None, "links"]),
            "laenge_wgs84": rng.choice(coordinates),
            "ingested_at": utc(rng.choice(["2023-01-01", "2023-01-02"])),
            "snapshot_date": rng.choice([None, date(2022, 1, 1)]),
        }
        for detector_id in [None, *names_by_id]
        for _ in range(12)
    ]
    known_detectors = [
        (1, 1, "A"),
        (2, 1, "B"),
        (3, 2, "C"),
        (4, 0, "twin"),
        (5, 9, "twin"),
        (6, 0, None),
    ]
    detector_rows = [
        {
            "det_id15": detector_id,
            "mq_id15": mq_id,
            "det_name_alt": name,
            "spur": rng.choice([None, "r"]),
        }
        | {
            "lon_wgs84": rng.choice(coordinates),
            "lat_wgs84": rng.choice(coordinates[1:]),
        }
        for detector_id, mq_id, name in known_detectors
    ]
    cross_section_rows = [
        {"mq_id15": mq_id, "mq_kurzname": name}
        for mq_id, name in enumerate(["M", "N", "lonely"], 1)
    ]
    return {
        tables.DETECTOR_MASTER: master_rows + master_rows[::5],
        tables.DIM_DETECTOR: detector_rows,
        tables.DIM_MQ: cross_section_rows,
    }


def _generate_logs(rng: random.Random) -> dict:
    timestamps = [
        utc("2024-01-01") + timedelta(microseconds=offset) for offset in (-1, 0, 0, 1)
    ]
    urls = [
        f"https://files.example/{name}{n}" for name in ("a", "A", "ä") for n in range(6)
    ]
    run_ids = [f"run {i}" for i in range(30)]
    empty_checksum = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

    def make_source_metadata(url: str) -> dict:
        return {
            "source_url": url,
            "dataset_version": rng.choice(["old", "new"]),
            "source_type": rng.choice(["detectors", "cross_sections"]),
            "month_key": rng.choice(["2022_09", "2022_12", "2023_01", "2023_04"]),
        }

    actions = [
        "ingested",
        "Ingested",
        "skipped_unchanged",
        "skip_missing",
        "register",
    ] * 3
    return {
        tables.LANDING_FILES: [
            make_source_metadata(rng.choice(urls[:9] + urls[:1] * 9))
            | {"delivery_id": i**9, "content": rng.choice([b"", b"", b"x"])}
            for i in range(-40, 40)
        ],
        tables.FILE_MANIFEST: [
            make_source_metadata(url)
            | {"checksum_sha256": empty_checksum}
            | {
                "last_status": rng.choice(
                    ["success", "skipped_unchanged", "failed", "unknown"]
                )
            }
            for url in urls[2:]
        ],
        tables.RUN_FILES: [
            {
                "run_id": run_id,
                "source_url": url,
                "action": rng.choice([*actions, "failed", "error"]),
                "row_count": rng.choice([None, 0, 2**40]),
                "message": rng.choice([None, "", "\U0001f6a6" * 600]),
                "created_at": rng.choice(timestamps),
            }
            for run_id in run_ids[:26]
            for url in rng.sample(urls, rng.choice([1, 2, 15]))
        ],
        tables.INGESTION_RUNS: [
            {
                "run_id": run_id,
                "triggered_by": "schedule",
                "status": rng.choice(["running", "running", "Running", "success"]),
                "started_at": timestamps[0],
                "notes": rng.choice([None, "earlier note"]),
                "payload": rng.choice(
                    [None, "", "[1]", "{", '{"a": 1, "a": 2}', '{"outcome": 1}']
                ),
            }
            for run_id in run_ids[2:]
        ],
        tables.MONTH_RUNS: [
            {
                "run_id": run_id,
                "ingestion_run_id": rng.choice([None, *run_ids[:4]]),
                "started_at": timestamps[0],
                "status": rng.choice(
                    ["running", "success", "failed", "partial", "lost"]
                ),
                "source_year": rng.choice([None, 2022, 2023, 2023]),
                "source_month": rng.choice([None, 2, 2, 11]),
                "source_layout": rng.choice([None, "old", "mixed", "both"]),
            }
            for run_id in ["a", *run_ids]
        ],
    }
