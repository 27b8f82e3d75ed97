"""Pearson correlations of nullable columns, using pairwise-complete observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_pairwise_correlations(
    df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` per group and pair (``signal_a``, ``signal_b``).

    A single pass computes moments per group and null pattern. Each pair then pools the few patterns
    in which both columns are non-null. The correlation is null if either column is constant. This
    is checked with min and max, since pooling can give a constant column a tiny nonzero variance.
    """
    columns = sorted({name for pair in pairs for name in pair})
    column_stats = (F.expr(f"""CASE WHEN count({x}) > 0
            THEN struct(min({x}) AS low, max({x}) AS high, avg({x}) AS mean, var_pop({x}) AS var)
        END AS of_{x}""") for x in columns)
    covariances = (
        (F.var_pop(x) if x == y else F.covar_pop(*sorted([x, y]))).alias(
            f"covar_{x}_{y}"
        )
        for x, y in pairs
    )
    partial_moments = (
        df.selectExpr(*keys, *(f"CAST({name} AS DOUBLE) AS {name}" for name in columns))
        .groupBy(*keys, *map(F.isnull, columns))
        .agg(F.count("*").alias("n"), *column_stats, *covariances)
    )

    stack_args = ", ".join(
        f"'{x}', '{y}', nvl2(covar_{x}_{y}, n, 0), covar_{x}_{y}, "
        f"nvl2(of_{y}, of_{x}, NULL), nvl2(of_{x}, of_{y}, NULL)"
        for x, y in pairs
    )
    pair_keys = (*keys, "signal_a", "signal_b")
    window_sql = f"OVER (PARTITION BY {', '.join(pair_keys)})"
    correlation = F.expr(
        """CASE WHEN min(x.low) < max(x.high) AND min(y.low) < max(y.high)
        THEN try_divide(
            sum(n * (covar + x_offset * y_offset)),
            sqrt(sum(n * (x.var + x_offset * x_offset)) * sum(n * (y.var + y_offset * y_offset))))
    END"""
    )
    return (
        partial_moments.selectExpr(
            *keys,
            f"stack({len(pairs)}, {stack_args}) AS (signal_a, signal_b, n, covar, x, y)",
        )
        .selectExpr(
            "*",
            f"x.mean - try_divide(sum(n * x.mean) {window_sql}, sum(n) {window_sql}) AS x_offset",
            f"y.mean - try_divide(sum(n * y.mean) {window_sql}, sum(n) {window_sql}) AS y_offset",
        )
        .groupBy(*pair_keys)
        .agg(F.sum("n").alias("n_pairs"), correlation.alias("correlation"))
    )
