"""Mix sources to target weights using whole documents, matching word counts exactly if possible.

Each source is repeated for as many full epochs as its target allows. Filling the remainder is a
subset-sum problem, which stays small because documents of equal length are interchangeable: it is
solved on the histogram of document lengths. A seeded hash then selects the documents of each
length. Only the hashes are ranked; full rows are compared against the resulting cutoff.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from heapq import heappop, heappush
from itertools import accumulate, cycle
from math import gcd, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanetrust.llm.frames import id_size_bytes, join_lookup, unique_column_name
from lanetrust.llm.tokens import WORDS, Tokens, map_text_chunks
from lanetrust.session import create_literal_df, materialize

MAX_SOURCES = 100_000
"""Maximum number of sources allowed, since one row per source is collected and broadcast."""

Source = str | None
Weights = Mapping[Source, float]


@dataclass(frozen=True)
class MixConfig:
    budget: float = 1.0
    """Size of the mix, as a multiple of the corpus size."""
    max_epochs: int = 2
    """Maximum number of times a document can be sampled."""
    seed: int = 0
    reserve: int = 1 << 16
    """Words of each target left for the knapsack solver after proportional allocation by length."""
    slices: int = 1024
    """Number of independently ranked hash buckets per source and document length."""


def cycle_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns the given weights to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def allocate_source_targets(
    sizes: Mapping[Source, int], weights: Weights, config: MixConfig
) -> dict[Source, Fraction]:
    """Allocate the budget by weight, redistributing whatever exceeds a source's epoch limit."""
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    budget = Fraction(config.budget) * sum(sizes.values())
    total_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        share = budget * active_weights[source] / total_weight
        targets[source] = min(share, Fraction(config.max_epochs * sizes[source]))
        budget -= targets[source]
        total_weight -= active_weights[source]
    return targets


def _binary_split_counts(
    order: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Split each count into bundles of 1, 2, 4, ... that can sum to any quantity up to it."""
    remaining, bundle_size = counts.copy(), 1
    while len(order := order[remaining[order] > 0]):
        yield from ((idx, min(bundle_size, remaining[idx])) for idx in order)
        remaining -= bundle_size
        bundle_size *= 2


def solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return per-length counts whose total is closest to the budget, the lower total on ties."""
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int32)
    bundles = []
    order = np.random.default_rng(seed).permutation(len(lengths))
    for idx, quantity in _binary_split_counts(
        order, np.minimum(counts, 2 * budget // lengths)
    ):
        if reachable[budget]:
            break
        weight = lengths[idx] * quantity
        new_totals = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_totals], last_bundle[new_totals] = True, len(bundles)
        bundles.append((idx, quantity))

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        idx, quantity = bundles[last_bundle[total]]
        selected[idx] += quantity
        total -= lengths[idx] * quantity
    return selected


def rebalance_selection(
    lengths: list[int], selected: list[int], available: list[int], excess: int
) -> np.ndarray:
    """Return the per-length count changes that best correct a total ``excess`` over the budget.

    Implements the balanced dynamic program from Pisinger, "Linear Time Algorithms for Knapsack
    Problems with Bounded Weights" (1999): add documents only when under budget, and remove them
    only when over. The excess is then bounded by the maximum length, so the result is exact for any
    budget size. Documents are removed in a fixed order, and each excess value stores the path that
    has advanced the least through that order.
    """

    def distance_key(candidate: int) -> tuple[int, int]:
        return abs(candidate), candidate

    step = gcd(*lengths)
    ends = list(accumulate(selected))
    target = min(excess % step, excess % step - step, key=distance_key)
    states = {}
    visited = {}
    over_budget = []
    under_budget = set()

    def update_state(total: int, cursor: int, path: tuple | None) -> None:
        if total not in states or cursor < states[total][0]:
            states[total] = cursor, path
            if total > 0:
                heappush(over_budget, -total)
            else:
                under_budget.add(total)

    def expand_removals() -> None:
        while over_budget and target not in states:
            total = -heappop(over_budget)
            cursor, path = states[total]
            first, last = (
                bisect_right(ends, pos) for pos in (cursor, visited.get(total, inf))
            )
            visited[total] = cursor
            for idx in filter(
                selected.__getitem__, range(first, min(last + 1, len(ends)))
            ):
                pos = max(cursor, ends[idx] - selected[idx]) + 1
                update_state(total - lengths[idx], pos, (idx, -1, path))

    update_state(excess, 0, None)
    expand_removals()
    for idx, length in enumerate(lengths):
        if target in states:
            break
        under_budget.update(total for total in states if total <= 0)
        for _ in range(available[idx]):
            if target in states or not under_budget:
                break
            frontier = [(total, *states[total]) for total in under_budget]
            under_budget.clear()
            for total, cursor, path in frontier:
                update_state(total + length, cursor, (idx, 1, path))
            expand_removals()

    deltas, (_, path) = (
        np.zeros(len(lengths), np.int64),
        states[min(states, key=distance_key)],
    )
    while path:
        idx, delta, path = path
        deltas[idx] += delta
    return deltas


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, config: MixConfig
) -> np.ndarray:
    """Return how many documents of each length to select to get closest to the budget.

    Lengths must be positive, and the budget must be below the documents' total size.

    Everything except the reserve is allocated proportionally, longest first, carrying rounding
    remainders forward. This preserves the source's length distribution and keeps the knapsack
    small. Any remaining error is rebalanced, so the total does not depend on the reserve.
    """
    sample_rate = Fraction(max(budget - config.reserve, 0), int(lengths @ counts))
    selected, carry = np.zeros_like(counts), Fraction(0)
    for idx in np.argsort(-lengths):
        length = int(lengths[idx])
        count = int(counts[idx])
        carry += sample_rate * length * count
        selected[idx] = quantity = min(carry // length, count)
        carry -= quantity * length
    selected += solve_knapsack(
        lengths, counts - selected, budget - int(lengths @ selected), config.seed
    )
    rebalance_args = (
        array.tolist() for array in (lengths, selected, counts - selected)
    )
    return selected + rebalance_selection(
        *rebalance_args, int(lengths @ selected) - budget
    )


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return map_text_chunks(
        lambda texts: pa.array(Tokens(texts, WORDS).counts), "long", text
    )


def _plan_sources(
    slice_counts: DataFrame, weights: Weights | Callable, config: MixConfig
) -> DataFrame:
    """Return each source's size, target, number of full epochs, and remaining word budget."""
    totals = slice_counts.groupBy("source").agg(F.sum(F.col("size") * F.col("count")))
    sizes = dict(totals.take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = allocate_source_targets(
        sizes, weights(sources) if callable(weights) else weights, config
    )
    rows = [
        (
            source,
            size,
            float(targets[source]),
            *divmod(round(targets[source]), max(size, 1)),
        )
        for source, size in sizes.items()
    ]
    schema = (
        "source string, source_size long, target double, epochs long, open_words long"
    )
    return create_literal_df(slice_counts.sparkSession, rows, schema)


def _null_safe_left_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join on ``keys`` using null-safe equality."""
    renamed = right.withColumnsRenamed({key: f"other_{key}" for key in keys})
    conditions = [F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in keys]
    return left.join(renamed, conditions, "left").drop(
        *(f"other_{key}" for key in keys)
    )


def _compute_sampling_cutoffs(
    sample_keys: DataFrame,
    slice_counts: DataFrame,
    sources: DataFrame,
    config: MixConfig,
) -> DataFrame:
    """Return the last ``slice`` and ``draw`` sampled in the partial epoch, per source and size.

    If only some of the rows tied at the cutoff are sampled, ``tied`` holds how many. A source of n
    words has fewer than sqrt(2 n) distinct lengths, which bounds the input to each knapsack.
    """

    def fit_source_budget(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        budget = histogram["open_words"][0].as_py()
        selected = fit_budget(
            histogram["size"].to_numpy(), histogram["count"].to_numpy(), budget, config
        )
        return histogram.select(["source", "size"]).append_column(
            "wanted", pa.array(selected)
        )

    sample_counts = (
        _null_safe_left_join(slice_counts, F.broadcast(sources), "source")
        .filter((F.col("size") > 0) & (F.col("open_words") > 0))
        .groupBy("source", "open_words", "size")
        .agg(F.sum("count").alias("count"))
        .groupBy("source")
        .applyInArrow(fit_source_budget, "source string, size long, wanted long")
    )
    running_count = F.sum("count").over(
        Window.partitionBy("source", "size").orderBy("slice")
    )
    cutoff_slices = (
        _null_safe_left_join(slice_counts, sample_counts, "source", "size")
        .withColumn("quota", F.col("wanted") - (running_count - F.col("count")))
        .filter("quota BETWEEN 1 AND count")
    )
    window = Window.partitionBy("source", "size", "slice").orderBy("draw")
    return (
        _null_safe_left_join(
            sample_keys, cutoff_slices.hint("merge"), "source", "size", "slice"
        )
        .filter("quota IS NOT NULL")
        .withColumns(
            {"before": F.rank().over(window) - 1, "through": F.count("*").over(window)}
        )
        .filter("before < quota AND quota <= through")
        .selectExpr("*", "if(quota < through, quota - before, NULL) AS tied")
        .distinct()
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each document bring each ``source`` close to its target.

    ``weights`` is a mapping from source to weight, or a function that builds one from the sources,
    sorted by code point with null last. Sources without a weight are not sampled. ``size`` is the
    document size, by default the word count of ``text``. Adds the columns ``size``,
    ``source_size``, ``target`` (per source), ``copies``, and ``taken`` (copies times size). The
    result is deterministic regardless of partitioning.

    Null is treated as a separate source. Null or empty texts have size 0 and are included only in
    full epochs; texts are never truncated. The sampling hash uses ``doc_id``, which may be null,
    and ``text``. Duplicate rows count as separate documents. Empty input produces empty output.
    Other columns pass through, except that those named like an added column are overwritten.
    """
    key_col, plan_col, cutoff_col = (
        unique_column_name(docs, name) for name in ("draw", "plan", "cut")
    )
    doc_size = word_count(F.col("text")) if size is None else F.coalesce(size, F.lit(0))
    doc_hash = F.xxhash64("doc_id", "text", F.lit(config.seed))
    sample_key = F.struct(
        F.pmod(doc_hash, F.lit(config.slices)).alias("slice"), doc_hash.alias("draw")
    )
    keyed_docs = docs.withColumns({"size": doc_size.cast("long"), key_col: sample_key})
    source = F.col("source").cast("string").alias("source")

    sample_keys = materialize(keyed_docs.select(source, "size", f"{key_col}.*"))
    slice_counts = materialize(sample_keys.groupBy("source", "size", "slice").count())
    sources = _plan_sources(slice_counts, weights, config)
    cutoffs = materialize(
        _compute_sampling_cutoffs(sample_keys, slice_counts, sources, config).select(
            F.struct("source", "size").alias("cell"),
            F.struct(F.struct("slice", "draw").alias("last"), "tied").alias(cutoff_col),
        )
    )
    plans = sources.select(
        "source", F.struct("source_size", "target", "epochs").alias(plan_col)
    )
    for lookup, join_key in ((plans, source), (cutoffs, F.struct(source, "size"))):
        key_bytes = id_size_bytes(lookup[0])
        keyed_docs = join_lookup(
            keyed_docs,
            lookup,
            join_key,
            "left",
            spread_by=[key_col],
            payload_bytes=key_bytes,
        )

    def add_plan_columns(df: DataFrame, is_sampled: Column) -> DataFrame:
        return (
            df.withColumns(
                {name: F.col(plan_col)[name] for name in ("source_size", "target")}
            )
            .withColumn(
                "copies",
                F.col(plan_col)["epochs"] + is_sampled.eqNullSafe(True).cast("long"),
            )
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop(key_col, plan_col, cutoff_col)
        )

    cutoff_key = F.col(cutoff_col)["last"]
    tie_quota = F.col(cutoff_col)["tied"]
    if cutoffs.filter(tie_quota.isNotNull()).isEmpty():
        return add_plan_columns(keyed_docs, F.col(key_col) <= cutoff_key)
    # Duplicate rows have the same hash, so break ties at the cutoff by row number.
    is_tied = tie_quota.isNotNull() & (F.col(key_col) == cutoff_key)
    row_number = F.row_number().over(
        Window.partitionBy("source", "size").orderBy(key_col)
    )
    untied_docs = add_plan_columns(
        keyed_docs.filter(~is_tied), F.col(key_col) <= cutoff_key
    )
    return untied_docs.union(
        add_plan_columns(keyed_docs.filter(is_tied), row_number <= tie_quota)
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per copy, with a zero-based ``epoch``."""
    epochs = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return plan.filter(F.col("copies") > 0).withColumn("epoch", epochs)
