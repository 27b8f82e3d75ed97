"""Near-duplicate document clustering with MinHash LSH, verified on full shingle sets.

1. Documents with identical shingle sets are linked to the lowest id, which represents them all.
2. Each MinHash bucket generates a star of candidate pairs: its most central member (the hub) paired
   with each other member. A bucket of n members costs n - 1 comparisons, however large it is.
3. A star misses members that are similar to each other but not to the hub. In buckets that still
   span several components, cross-component pairs are compared on sketches with no false negatives.
4. Buckets too large for step 3 go through an exact prefix filter on their rare shingles, which
   pairs each document with a bounded number of others per shingle.
5. Members of a large bucket whose rarest shingles are still frequent (a "crowd") are partitioned
   by additional hashes and compared as in step 3.
6. Crowd members that remain in different components have their sketches compared block by block,
   so the partitioning loses no edges.

Only candidates are shingled a second time; for all other documents, only a sketch is stored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanetrust.llm import crowds
from lanetrust.llm.components import (
    connected_components,
    merge_components,
    with_component_id,
)
from lanetrust.llm.frames import (
    skew_join,
    replicate_per_salt,
    keep_ids,
    collect_salt_mask,
    with_struct_fields,
    with_group_aggregates,
    with_salt,
    exclude_ids,
)
from lanetrust.llm.minhash import MinHash
from lanetrust.session import materialize, union_all

MAX_HUBS = 32
"""A shingle is ``crowded`` (a hot key) above this many documents outside its largest component."""


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, min_percent: int
) -> Column:
    """Check whether two sets reach the Jaccard threshold, using exact integer arithmetic."""
    return 100 * overlap.cast("long") >= min_percent * (
        size.cast("long") + other_size - overlap
    )


def _find_exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    duplicates = with_group_aggregates(
        sketches.select("doc_id", "fingerprint"),
        "fingerprint",
        F.min("doc_id").alias("hub"),
        F.count("*").alias("members"),
        spread_by="doc_id",
        having=F.col("members") > 1,
    )
    return duplicates.select("doc_id", "hub")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set and bucket, for buckets with multiple sets.

    ``company`` is the total size of a set's buckets and serves as a centrality score. It is highest
    for the set that the others were derived from, which makes the best hub.
    """
    representatives = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )
    shared_buckets = with_group_aggregates(
        representatives.select("doc_id", F.explode("buckets").alias("bucket")),
        "bucket",
        F.count("*").alias("members"),
        spread_by="doc_id",
        having=F.col("members") > 1,
    )
    return shared_buckets.withColumn(
        "company", F.sum("members").over(Window.partitionBy("doc_id"))
    )


def build_star_edges(buckets: DataFrame) -> DataFrame:
    """Pair each bucket member with the hub, chosen by highest ``company`` and then lowest id."""
    hub = F.min_by("doc_id", F.struct(-F.col("company"), "doc_id")).alias("hub")
    spokes = with_group_aggregates(buckets, "bucket", hub, spread_by="doc_id")
    return (
        spokes.filter(F.col("doc_id") != F.col("hub"))
        .select("doc_id", "hub")
        .distinct()
    )


def _confirmed(
    candidates: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the Jaccard threshold.

    The skew join spreads the pairs of a large star across many tasks.
    """
    candidates = materialize(candidates)
    hubs = keep_ids(shingle_sets, candidates.select(F.col("hub").alias("doc_id")))
    pairs = skew_join(
        candidates.join(shingle_sets, "doc_id"),
        hubs.select("doc_id", F.col("shingles").alias("hub_shingles")),
        F.col("hub"),
        spread_by=["doc_id"],
    )
    overlap = F.size(F.array_intersect("shingles", "hub_shingles"))
    is_similar = _meets_jaccard_threshold(
        overlap, F.size("shingles"), F.size("hub_shingles"), min_percent
    )
    return pairs.filter(is_similar).select(candidates.columns)


def _filter_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key spans multiple components, adding its row count and min/max component."""
    return with_group_aggregates(
        rows,
        key,
        F.count("*").alias("holders"),
        F.min("component_id").alias("lowest"),
        F.max("component_id").alias("highest"),
        spread_by="doc_id",
        having=F.col("lowest") < F.col("highest"),
    )


def _select_prefix_shingles(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Select the shingles that could be the rarest shared with a similar set in another component.

    The overlap of two sets is limited to their rarest common shingle and the more frequent ones;
    ``reach`` is this upper bound. This is the positional filter of Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection" (2008). A text that merely quotes a popular
    passage keeps no shingles.

    ``circle`` is the blocking key: shingles are only counted and matched within the same block.
    """
    shingles = shingle_sets.select(
        "doc_id",
        "component_id",
        "circle",
        F.xxhash64("fingerprint", "circle").alias("version"),
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    scoped_shingles = shingles.withColumn(
        "shingle", F.xxhash64("circle", "shingle")
    ).drop("circle")
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("holders"), "shingle"
    )
    return (
        _filter_cross_component_keys(scoped_shingles, "shingle")
        .withColumn("reach", F.row_number().over(frequency_window))
        .filter(
            _meets_jaccard_threshold(
                F.col("reach"), F.col("size"), F.col("reach"), min_percent
            )
        )
        .select("shingle", "doc_id", "component_id", "size", "reach")
    )


def _with_shingle_stats(prefixes: DataFrame) -> DataFrame:
    """Add each shingle's ``largest`` component, minimum set size and ``crowded`` (hot key) flag."""
    salted = with_salt(prefixes, "doc_id")
    component_stats = salted.groupBy("shingle", "component_id").agg(
        F.count("*").alias("members"), F.min("size").alias("size"), collect_salt_mask()
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max_by("component_id", F.struct("members", "component_id")).alias("largest"),
        (F.sum("members") - F.max("members")).alias("hubs"),
        F.min("size").alias("least_size"),
        F.bit_or("salts").alias("salts"),
    )
    joined = salted.join(
        replicate_per_salt(shingle_stats.filter("hubs > 0")), ["shingle", "salt"]
    )
    return joined.withColumn("crowded", F.col("hubs") > MAX_HUBS)


def _find_missed_candidates(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Return all cross-component pairs that share a prefix shingle and pass the positional filter.

    A shingle's largest component provides no hubs, so its members are never joined to each other.
    """
    hubs = prefixes.filter(
        (F.col("component_id") != F.col("largest"))
        & _meets_jaccard_threshold(
            F.col("reach"), F.col("size"), F.col("least_size"), min_percent
        )
    )
    hub_component = F.col("hub.component_id")
    spoke_component = F.col("spoke.component_id")
    max_overlap = F.least("hub.reach", "spoke.reach")
    return (
        replicate_per_salt(hubs)
        .alias("hub")
        .join(prefixes.alias("spoke"), ["shingle", "salt"])
        .filter(
            (spoke_component == F.col("hub.largest"))
            | (spoke_component < hub_component)
        )
        .filter(
            _meets_jaccard_threshold(
                max_overlap, F.col("hub.size"), F.col("spoke.size"), min_percent
            )
        )
        .select(
            "spoke.doc_id",
            spoke_component,
            F.col("hub.doc_id").alias("hub"),
            hub_component.alias("hub_component"),
        )
    )


def _deduplicate_pairs(candidates: DataFrame) -> DataFrame:
    """Return one row per unordered pair, keeping one of the directions present in the input."""
    pairs = candidates.distinct().groupBy(
        F.least("doc_id", "hub"), F.greatest("doc_id", "hub")
    )
    return pairs.agg(F.min(F.struct(*candidates.columns)).alias("pair")).select(
        "pair.*"
    )


def _build_component_edges(
    candidates: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    return _confirmed(_deduplicate_pairs(candidates), shingle_sets, min_percent).select(
        "component_id", "hub_component"
    )


def _add_missing_edges(
    edges: DataFrame, crowd: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Add edges for similar ``crowd`` members that share a bucket but are not yet connected."""
    edges = materialize(edges)
    regrouped = merge_components(crowd, connected_components(edges), spread_by="doc_id")
    candidates = crowds.find_cell_candidates(
        crowds.replicate_to_cells(regrouped), shingle_sets, min_percent
    )
    return edges.union(_build_component_edges(candidates, shingle_sets, min_percent))


def _find_cross_component_edges(
    buckets: DataFrame, shingle_sets: DataFrame, components: DataFrame, min_percent: int
) -> DataFrame:
    """Find edges between ``components`` that the star candidates missed.

    Large buckets are blocked by their lowest component id (``circle``). A pair that shares many
    buckets is therefore checked about once, and sharing a rare shingle alone never makes two
    documents a candidate pair.
    """
    members = with_component_id(
        buckets.filter(F.col("members") > 2), "doc_id", components
    )
    member_cols = ["doc_id", "component_id", "bucket"]
    mixed_buckets = materialize(
        _filter_cross_component_keys(members, "bucket").select(
            *member_cols, "holders", "lowest"
        )
    )
    fits_in_cell = F.col("holders") <= crowds.CELL_MEMBERS
    small_buckets = mixed_buckets.filter(fits_in_cell).select(member_cols)
    large_buckets = mixed_buckets.filter(~fits_in_cell)
    candidates, crowd_dfs = [], None
    if not large_buckets.isEmpty():
        blocking_keys = large_buckets.selectExpr(
            "doc_id", "component_id", "lowest AS circle"
        ).distinct()
        prefixes = materialize(
            _select_prefix_shingles(
                shingle_sets.join(blocking_keys, "doc_id"), min_percent
            )
        )
        prefixes = materialize(_with_shingle_stats(prefixes))
        candidates.append(
            _find_missed_candidates(prefixes.filter("NOT crowded"), min_percent)
        )
        if not (hot_prefixes := prefixes.filter("crowded")).isEmpty():
            crowd_dfs = keep_ids(
                large_buckets.select(member_cols), hot_prefixes
            ), keep_ids(shingle_sets, hot_prefixes)
            small_buckets = small_buckets.union(crowds.split_large_buckets(*crowd_dfs))
    candidate_sets = keep_ids(shingle_sets, mixed_buckets)
    candidates.append(
        crowds.find_cell_candidates(small_buckets, candidate_sets, min_percent)
    )
    edges = _build_component_edges(union_all(candidates), candidate_sets, min_percent)
    return _add_missing_edges(edges, *crowd_dfs, min_percent) if crowd_dfs else edges


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), min_percent: int = 80
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``kept`` (whether it has that id). Texts are not truncated.

    A text that is null or has no words has no shingles and matches nothing. A row with a null id
    also matches nothing and is kept with a null component. Rows with the same id are treated as one
    document with the edges of all their texts. Empty input gives empty output. Only ``doc_id`` and
    ``text`` are read.
    """
    texts = docs.select("doc_id", "text")
    sketches = materialize(
        with_struct_fields(texts, minhash.sketch(F.col("text"))).drop("text")
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    buckets = materialize(_find_shared_buckets(valid_sketches))

    candidates = keep_ids(texts, buckets).distinct()
    shingle_sets = materialize(
        with_struct_fields(candidates, minhash.full_set(F.col("text"))).drop("text")
    )
    star_edges = _confirmed(build_star_edges(buckets), shingle_sets, min_percent)
    components = connected_components(
        star_edges.unionByName(_find_exact_duplicate_edges(valid_sketches))
    )
    merged_components = connected_components(
        _find_cross_component_edges(buckets, shingle_sets, components, min_percent)
    )

    assignments = with_component_id(
        sketches.select("doc_id", "n_shingles"), "doc_id", components
    )
    return merge_components(
        assignments, merged_components, spread_by="doc_id"
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), min_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns unchanged.

    Edge cases are handled as in ``group_near_duplicates``. Retained rows are also deduplicated on
    ``doc_id`` and ``text``.
    """
    id_counts = (
        group_near_duplicates(docs, minhash, min_percent)
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    deduplicated = keep_ids(docs, duplicate_ids.filter("kept")).dropDuplicates(
        ["doc_id", "text"]
    )
    return exclude_ids(docs, duplicate_ids).union(deduplicated)
