"""Distributed connected components for graphs too large for a single machine.

Alternates large-star and small-star steps, as in Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Neither step increases the edge count, and together they halve long paths, so
the algorithm converges in a few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrust.llm.frames import id_size_bytes, join_lookup, with_group_aggregates
from lanetrust.session import materialize


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``node`` > ``other``, dropping self-loops and duplicates."""
    endpoints = edges.columns
    oriented = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("other")
    )
    return oriented.filter(F.col("node") != F.col("other")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, "node", F.min("other").alias("lowest"), spread_by="other"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select("other", F.least("node", "lowest")).toDF(
        "node", "other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour, replacing its edges."""
    source = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return _canonicalize_edges(
        _with_min_neighbour(edges).select(source.alias("moved"), "lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    bounds = by_node.agg(
        F.min("other").alias("lowest"), F.max("other").alias("highest")
    )
    return not bounds.filter("lowest < node AND lowest < highest").count()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``component``, its smallest reachable node.

    Component roots have no output row. Self-loops and edges with a null endpoint are ignored. Each
    iteration is materialized to shared storage, so executor loss does not recompute earlier ones.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def with_component_id(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Set ``component_id`` to the component of ``node_col``, defaulting to the node itself."""
    return (
        df.join(components, F.col(node_col) == F.col("node"), "left")
        .withColumn("component_id", F.coalesce("component", node_col))
        .drop(*components.columns)
    )


def merge_components(df: DataFrame, mapping: DataFrame, *, spread_by: str) -> DataFrame:
    """Remap each ``component_id`` to its component in ``mapping``, if present.

    One component may contain most rows; the ``spread_by`` column is used to spread skewed keys.
    """
    current_id = F.col("component_id")
    row_bytes = id_size_bytes(F.col("node")) + id_size_bytes(F.col("component"))
    joined = join_lookup(
        df, mapping, current_id, "left", spread_by=[spread_by], payload_bytes=row_bytes
    )
    return joined.withColumn("component_id", F.coalesce("component", current_id)).drop(
        "component"
    )
