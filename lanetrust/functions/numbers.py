"""Arithmetic for scores and ratios, exact wherever a label or flag depends on the result."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clamp(value: str) -> Column:
    """Clamp a value to the range [0, 1]. Null becomes 0."""
    return F.expr(f"least(greatest({value}, 0), 1)")


def round_to_six_places(value: str) -> Column:
    """Round a non-negative double half up to six decimals, avoiding ``round``'s string conversion.

    The offset is slightly above 0.5 so that ties still round up despite floating-point error.
    Values of 1e12 or more are unchanged, as a double has no sixth decimal at that magnitude.
    """
    return F.expr(
        f"if({value} < 1e12, floor(({value}) * 1e6 + 0.500000001D) / 1e6, {value})"
    )


def mean_score(score: str) -> Column:
    """Return an aggregate expression for the mean of six-decimal scores between 0 and 1.

    The sum is exact and divided only once, so a mean that falls on a band threshold compares equal
    to it regardless of summation order. The low decimal precision lets Spark sum 64-bit integers.
    """
    scaled_sum = f"CAST(sum(CAST({score} AS DECIMAL(8,6))) * 1000000 AS BIGINT)"
    return F.expr(f"try_divide({scaled_sum}, count({score}) * 1e6)")


def _decimal_divide_sql(numerator: str, denominator: str) -> str:
    return f"try_divide(CAST({numerator} AS DECIMAL(19,0)), CAST({denominator} AS DECIMAL(19,0)))"


def percent(count: str, total: str) -> Column:
    """Return ``count / total`` as a percentage, rounded half to even to one decimal place."""
    return F.expr(
        f"CAST(bround({_decimal_divide_sql(f'100 * ({count})', total)}, 1) AS DECIMAL(4,1))"
    )


def rate(count: str, total: str) -> Column:
    """Return ``count / total``, rounded half up to six decimal places."""
    return F.expr(f"CAST({_decimal_divide_sql(count, total)} AS DECIMAL(12,6))")


def cast_to_common_type(df: DataFrame, expressions: Iterable[str]) -> list[str]:
    """Cast the SQL expressions to their least common type, as required by ``stack``."""
    expressions = list(expressions)
    ((_, common_type),) = df.selectExpr(f"coalesce({', '.join(expressions)})").dtypes
    return [f"CAST({expression} AS {common_type})" for expression in expressions]
