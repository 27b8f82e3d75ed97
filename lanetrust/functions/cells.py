"""Split delimited lines into cells and cast them. Malformed cells become null instead of raising.

Spark's casts are too permissive (``+5``, ``1d``, a bare year), so each is guarded by a regex. The
single-cell functions return SQL strings so they can be used inside a ``transform`` over cells.
"""

from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# These match a cell with its leading delimiter, and the quoted and trailing parts of a quoted cell.
# Both patterns behave the same in Java and Python, and never backtrack.
CELL_PATTERN = '{0}((?:"(?:[^"]++|"")*+"?)?[^{0}]*+)'
QUOTED_PATTERN = '(?s)^"((?:[^"]++|"")*+)"?(.*)'

# Printable ASCII without quotes, with spaces allowed only between digits, as in a timestamp.
_PLAIN_LINE = r"[!#-~\t]++(?:(?<=\d) \d[!#-~\t]*+)*+"
_MANTISSA = r"[+-]?(?:\d++[.,]?\d*+|[.,]\d++)"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DOTTED_DATE = r"\d\d\.\d\d\.(?!0000)\d{4}"
_ISO_MINUTE = rf"{_ISO_DATE}[T ]\d\d:\d\d"
_ISO_SECOND = rf"{_ISO_MINUTE}:\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

_MONTH_NAMES = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
_HTTP_DATE = r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d\d) (\w{3}) ((?!0000)\d{4}) (\d\d:\d\d:\d\d) GMT\z"


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^{pattern}\z'"


def split_line(line: str, delimiter: str) -> Column:
    """Split a line into unquoted, trimmed cells. Return null for an empty line.

    Most lines need no unquoting or trimming, so they use a plain ``split`` as a fast path.
    """
    escaped_delimiter = f"concat(chr(92), {delimiter})"
    no_embedded_tabs = f"({delimiter} = chr(9) OR NOT contains({line}, chr(9)))"
    cell_pattern = f"replace('{CELL_PATTERN}', '{{0}}', {escaped_delimiter})"
    quoted, trailing = (
        f"regexp_extract(cell, '{QUOTED_PATTERN}', {group})" for group in (1, 2)
    )
    return F.expr(f"""CASE
        WHEN {_full_match_sql(line, _PLAIN_LINE)} AND {no_embedded_tabs} THEN split({line}, {escaped_delimiter})
        WHEN {line} != '' THEN transform(
            regexp_extract_all(concat({delimiter}, {line}), {cell_pattern}),
            cell -> btrim(
                if(startswith(cell, '"'), concat(replace({quoted}, '""', '"'), {trailing}), cell),
                '{WHITE_SPACE}'))
    END""")


def is_blank(cell: str) -> str:
    return _full_match_sql(cell, "(?i:nan)?")


def blank_to_null(cell: str) -> str:
    return f"if({is_blank(cell)}, NULL, {cell})"


def to_integer(cell: str, data_type: str = "int", decimal_separators: str = ".") -> str:
    """Parse an integer, allowing an all-zero fraction after one of the ``decimal_separators``."""
    is_small_integer = _full_match_sql(cell, r"\d{1,9}")
    is_integer = _full_match_sql(cell, rf"-?\d++(?:[{decimal_separators}]0++)?")
    return f"""CASE
        WHEN {is_small_integer} THEN CAST({cell} AS {data_type})
        WHEN {is_integer} THEN try_cast(split({cell}, '[.,]')[0] AS {data_type})
    END"""


def to_decimal(cell: str, data_type: str) -> str:
    """Parse a number with a decimal point or comma, rounding half up.

    Values with more than three exponent digits are cast to double first, to prevent Spark from
    building a huge decimal.
    """
    is_standard_number = _full_match_sql(cell, _MANTISSA + r"(?:[eE][+-]?\d{1,3})?")
    has_exponent = _full_match_sql(cell, _MANTISSA + r"[eE][+-]?\d++")
    normalized = f"replace({cell}, ',', '.')"
    return f"""CASE
        WHEN {is_standard_number} THEN try_cast({normalized} AS {data_type})
        WHEN {has_exponent} THEN try_cast(try_cast({normalized} AS DOUBLE) AS {data_type})
    END"""


def to_date(cell: str) -> str:
    """Parse a valid date in ``yyyy-MM-dd`` or ``dd.MM.yyyy`` format."""
    return f"""try_cast(CASE
        WHEN {_full_match_sql(cell, _ISO_DATE)} THEN {cell}
        WHEN {_full_match_sql(cell, _DOTTED_DATE)}
            THEN concat_ws('-', substr({cell}, 7, 4), substr({cell}, 4, 2), substr({cell}, 1, 2))
    END AS DATE)"""


def to_timestamp(cell: str, zone: str) -> str:
    """Parse an ISO 8601 timestamp, treating values without an offset as local time in ``zone``."""
    return f"""try_cast(CASE
        WHEN {_full_match_sql(cell, _ISO_SECOND + _OFFSET)} THEN {cell}
        WHEN {_full_match_sql(cell, _ISO_SECOND)} THEN concat({cell}, ' {ZoneInfo(zone)}')
        WHEN {_full_match_sql(cell, _ISO_MINUTE + _OFFSET)} THEN overlay({cell}, ':00', 17, 0)
        WHEN {_full_match_sql(cell, _ISO_MINUTE)} THEN concat({cell}, ':00 {ZoneInfo(zone)}')
    END AS TIMESTAMP)"""


def parse_http_date(text: str) -> Column:
    """A date such as ``Mon, 19 Apr 2021 01:34:20 GMT``."""
    day, month, year, time = (
        F.regexp_extract(text, _HTTP_DATE, group) for group in range(1, 5)
    )
    month_number = F.array_position(F.lit(_MONTH_NAMES), month)
    iso_timestamp = F.format_string("%s-%02d-%s %sZ", year, month_number, day, time)
    return F.when(month_number > 0, iso_timestamp.try_cast("timestamp"))
