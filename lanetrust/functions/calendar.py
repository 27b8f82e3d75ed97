"""Local and UTC date parts, computed from epoch seconds and an explicit time zone."""

from collections.abc import Collection
from functools import reduce
from operator import or_
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanetrust.months import LOCAL_ZONE, get_month_bounds

_UTC_DATE = "date_from_unix_date(CAST(floor(unix_seconds({}) / 86400) AS INT))"
_UTC_HOUR = "CAST(pmod(unix_seconds({}), 86400) DIV 3600 AS INT)"
_UTC_MIDNIGHT = "timestamp_seconds(unix_date({}) * 86400L)"
_LOCAL_EPOCH_HOURS = "(unix_date({}) * 24L + {})"
_MONTH_KEY = (
    "coalesce(overlay(lpad(year({0}) * 100 + month({0}), 6, '0'), '_', 5, 0), '')"
)
_MONTH_START = "try_cast(replace({}, '_', '-') AS DATE)"


def _utc_to_local_sql(timestamp: str, zone: str) -> str:
    return f"from_utc_timestamp({timestamp}, '{ZoneInfo(zone)}')"


def _local_to_utc_sql(local_timestamp: str, zone: str) -> str:
    return f"to_utc_timestamp({local_timestamp}, '{ZoneInfo(zone)}')"


def utc_date_sql(timestamp: str) -> str:
    return _UTC_DATE.format(timestamp)


def utc_date(timestamp: str) -> Column:
    return F.expr(utc_date_sql(timestamp))


def utc_hour(timestamp: str) -> Column:
    return F.expr(_UTC_HOUR.format(timestamp))


def utc_month(timestamp: str) -> Column:
    return to_month_key(_UTC_DATE.format(timestamp))


def utc_midnight(date: str) -> Column:
    return F.expr(_UTC_MIDNIGHT.format(date))


def utc_calendar_columns(timestamp: str) -> dict[str, Column]:
    """Return the UTC calendar columns used in the reporting marts."""
    date = utc_date(timestamp)
    return {
        "d_utc": date,
        "year_utc": F.year(date),
        "month_utc": F.month(date),
        "day_utc": F.dayofmonth(date),
        "hour_utc": utc_hour(timestamp),
    }


def local_date(timestamp: str, zone: str = LOCAL_ZONE) -> Column:
    return utc_date(_utc_to_local_sql(timestamp, zone))


def local_hour(timestamp: str, zone: str = LOCAL_ZONE) -> Column:
    return utc_hour(_utc_to_local_sql(timestamp, zone))


def local_month(timestamp: str, zone: str = LOCAL_ZONE) -> Column:
    return utc_month(_utc_to_local_sql(timestamp, zone))


def local_midnight(date: str, zone: str = LOCAL_ZONE) -> Column:
    return F.expr(_local_to_utc_sql(_UTC_MIDNIGHT.format(date), zone))


def local_epoch_hours(date: str, hour: str) -> Column:
    """Combine a date and an hour of day into a sortable count of wall-clock hours since 1970."""
    return F.expr(_LOCAL_EPOCH_HOURS.format(date, hour))


def _hour_start_sql(date: str, hour: str, zone: str) -> str:
    return _local_to_utc_sql(
        f"timestamp_seconds({_LOCAL_EPOCH_HOURS.format(date, hour)} * 3600)", zone
    )


def earliest_hour_start(date: str, hour: str, zone: str = LOCAL_ZONE) -> Column:
    """Return the earliest start of a local hour. An hour skipped by DST maps to the next hour."""
    return F.expr(_hour_start_sql(date, hour, zone))


def latest_hour_start(date: str, hour: str, zone: str = LOCAL_ZONE) -> Column:
    """Like ``earliest_hour_start``, but an hour repeated by DST maps to its second occurrence."""
    start = _hour_start_sql(date, hour, zone)
    next_start = _hour_start_sql(date, f"{hour} + 1", zone)
    return F.expr(f"greatest({start}, {next_start} - INTERVAL 1 HOUR)")


def is_whole_hour(timestamp: str) -> Column:
    return F.expr(f"unix_micros({timestamp}) % 3600000000 = 0")


def to_month_key(date: str) -> Column:
    """Return a date's month key. It is non-nullable, so joins don't re-evaluate it for a null check."""
    return F.expr(_MONTH_KEY.format(date))


def month_start(month_key: str) -> Column:
    """Return the first day of the month, or null for a malformed key."""
    return F.expr(_MONTH_START.format(month_key))


def in_month(date: str) -> Column:
    """Check whether a date falls in the row's ``month_key``."""
    return F.expr(f"trunc({date}, 'month') = {_MONTH_START.format('month_key')}")


def in_local_month(timestamp: str, zone: str = LOCAL_ZONE) -> Column:
    return in_month(_UTC_DATE.format(_utc_to_local_sql(timestamp, zone)))


def in_local_months(
    timestamp: str, months: Collection[str], zone: str = LOCAL_ZONE
) -> Column:
    """Match timestamps in the given local months, using range filters for predicate pushdown."""
    bounds = set()
    for month in set(months):
        bounds ^= set(
            get_month_bounds(month, zone)
        )  # Shared bounds cancel, merging adjacent months.
    sorted_bounds = sorted(bounds)
    range_filters = (
        (F.col(timestamp) >= start) & (F.col(timestamp) < end)
        for start, end in zip(sorted_bounds[::2], sorted_bounds[1::2], strict=True)
    )
    return reduce(or_, range_filters, F.lit(False))
