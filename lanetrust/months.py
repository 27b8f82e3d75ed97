"""Helpers for month keys (``YYYY_MM``). Data is delivered, validated and overwritten by month."""

import re
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

LOCAL_ZONE = "Europe/Berlin"
MONTH_PATTERN = "[0-9]{4}_(?:0[1-9]|1[0-2])"

_SHORTEST_MONTH_DAYS = 28


def validate_month(month: str) -> None:
    if not re.fullmatch(MONTH_PATTERN, month):
        raise ValueError(f"expected a month as YYYY_MM, got {month!r}")


def first_day(month: str) -> date:
    validate_month(month)
    return date(int(month[:4]), int(month[5:]), 1)


def month_of(day: date) -> str:
    return f"{day.year:04d}_{day.month:02d}"


def _month_ordinal(month: str) -> int:
    day = first_day(month)
    return day.year * 12 + day.month - 1


def shift(month: str, offset: int) -> str:
    year, month_index = divmod(_month_ordinal(month) + offset, 12)
    return month_of(date(year, month_index + 1, 1))


def month_range(first: str, last: str) -> list[str]:
    """Return all months from ``first`` to ``last``, inclusive."""
    n_months = _month_ordinal(last) - _month_ordinal(first) + 1
    if n_months < 1:
        raise ValueError(f"the range {first}..{last} ends before it starts")
    return [shift(first, offset) for offset in range(n_months)]


def parse_month_selection(selection: str | Iterable[str | int]) -> list[str]:
    """Expand months (``2023_02``), ranges (``2023_02..2023_04``) and years into sorted keys."""
    months: set[str] = set()
    for item in map(str, [selection] if isinstance(selection, str) else selection):
        if re.fullmatch("[0-9]{4}", item):
            months.update(month_range(f"{item}_01", f"{item}_12"))
        else:
            first, is_range, last = item.partition("..")
            months.update(month_range(first, last if is_range else first))
    return sorted(months)


def previous_month(zone: str = LOCAL_ZONE) -> str:
    """Return the last complete local month, which scheduled runs process by default."""
    return shift(month_of(datetime.now(ZoneInfo(zone))), -1)


def get_month_bounds(month: str, zone: str = LOCAL_ZONE) -> tuple[datetime, datetime]:
    """Return the start (inclusive) and end (exclusive) of a local month in UTC."""
    start, end = (
        datetime.combine(first_day(key), time(), ZoneInfo(zone)).astimezone(UTC)
        for key in (month, shift(month, 1))
    )
    return start, end


def get_utc_date_bounds(month: str, zone: str = LOCAL_ZONE) -> tuple[date, date]:
    """Return the first and last UTC dates that overlap a local month."""
    start, end = get_month_bounds(month, zone)
    return start.date(), (end - timedelta(seconds=1)).date()


def months_between(start: datetime, end: datetime, zone: str = LOCAL_ZONE) -> list[str]:
    """Return the local months that overlap the half-open interval ``[start, end)``."""
    inclusive_bounds = (start, end - timedelta(microseconds=1))
    first, last = (month_of(ts.astimezone(ZoneInfo(zone))) for ts in inclusive_bounds)
    return month_range(first, last) if start < end else []


def add_lookback_months(months: Iterable[str], days: int) -> list[str]:
    """Return ``months`` plus any earlier months that a lookback of ``days`` days may overlap."""
    n_months = -(-days // _SHORTEST_MONTH_DAYS)
    return sorted(
        {key for month in months for key in month_range(shift(month, -n_months), month)}
    )


def add_adjacent_months(months: Iterable[str]) -> list[str]:
    """Return ``months`` plus the adjacent months, which may share a UTC date with them."""
    return sorted({shift(month, offset) for month in months for offset in (-1, 0, 1)})
