"""Main-text extraction by removing each site's template.

Every element's subtree is hashed, and Spark counts the pages per host that contain each hash.
Boilerplate such as menus, footers and notices recurs; articles do not. Pages are scanned twice, so
the aggregation shuffles only hashes and no single task has to process all of a host's pages.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from lanetrust.llm.frames import (
    join_lookup,
    unique_column_name,
    with_struct_fields,
    with_group_aggregates,
)
from lanetrust.llm.html_tree import INLINE_TAGS, Page
from lanetrust.llm.main_text import extract_article_text
from lanetrust.llm.tokens import map_text_chunks, to_struct_array
from lanetrust.llm.url_filter import url_host
from lanetrust.session import materialize


@dataclass(frozen=True)
class RecurrenceThresholds:
    """Minimum page counts and shares per host for a subtree to be recurring or site-wide.

    ``min_share`` also caps a host's template size at the mean subtrees per page / ``min_share``.
    """

    min_pages: int = 3
    min_share: float = 0.01
    site_wide_pages: int = 4
    site_wide_share: float = 0.8


def _parse_html(html: bytes | None) -> Page:
    return Page((html or b"").decode("utf-8-sig", errors="replace"))


def _fingerprint_pages(html_batch: list[bytes]) -> pa.Array:
    """Return each page's candidate article hash and its blocks' subtree and pattern hashes."""
    article_hashes, subtree_hashes = [], []
    for page in map(_parse_html, html_batch):
        article_hashes.append(xxh3_64_digest(extract_article_text(page)[0].encode()))
        blocks = (
            element for element in page.elements[1:] if element.tag not in INLINE_TAGS
        )
        hashes = {value for block in blocks for value in (block.subtree, block.pattern)}
        subtree_hashes.append(sorted(hashes))
    return to_struct_array(
        article=pa.array(article_hashes, pa.binary()),
        subtrees=pa.array(subtree_hashes, pa.list_(pa.int64())),
    )


def find_templates(
    pages: DataFrame, thresholds: RecurrenceThresholds = RecurrenceThresholds()
) -> DataFrame:
    """Return the ``recurring`` and ``site_wide`` subtree hashes for each ``host``.

    All pages are counted after deduplicating by host and article, so a frequently fetched article
    is not mistaken for a template. Pages without a host are ignored.
    """
    fingerprint = map_text_chunks(
        _fingerprint_pages, "article binary, subtrees array<long>", F.col("html")
    )
    pages_with_host = pages.select(url_host(F.col("url")).alias("host"), "html").filter(
        F.col("host") != ""
    )
    article_groups = with_struct_fields(pages_with_host, fingerprint).groupBy(
        "host", "article"
    )
    # Append a null sentinel per page so that the same aggregation also counts the host's pages.
    hashes_with_sentinel = F.array_append(F.min("subtrees"), F.lit(None).cast("long"))
    counts = materialize(
        article_groups.agg(hashes_with_sentinel.alias("subtrees"))
        .select("host", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= thresholds.min_pages)
    )
    page_count = F.col("pages")
    page_share = F.col("pages") / F.col("host_pages")
    is_site_wide = (page_share >= thresholds.site_wide_share) & (
        page_count >= thresholds.site_wide_pages
    )
    return (
        with_group_aggregates(
            counts, "host", F.max("pages").alias("host_pages"), spread_by="subtree"
        )
        .filter(F.col("subtree").isNotNull() & (page_share >= thresholds.min_share))
        .groupBy("host")
        .agg(
            F.collect_list(F.when(is_site_wide, F.col("subtree"))).alias("site_wide"),
            F.collect_list("subtree").alias("recurring"),
        )
    )


def _extract_articles(
    html_batch: pa.Array, site_wide: pa.Array, recurring: pa.Array, by_markup: bool
) -> pa.Array:
    @lru_cache(256)
    def unpack_hashes(packed: bytes) -> frozenset[int]:
        return frozenset(np.frombuffer(packed, np.int64).tolist())

    def to_hash_set(hash_list: pa.ListScalar) -> frozenset[int]:
        return unpack_hashes(
            hash_list.values.to_numpy().tobytes() if hash_list.is_valid else b""
        )

    rows = zip(html_batch.cast(pa.large_binary()), site_wide, recurring, strict=True)
    articles = [
        extract_article_text(
            _parse_html(html.as_py()), *map(to_hash_set, template), by_markup
        )
        for html, *template in rows
    ]
    return pa.array(
        articles, pa.struct({"text": pa.string(), "template_chars": pa.int64()})
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, by_markup: bool = True
) -> DataFrame:
    """Add each page's article ``text``, its length ``n_chars``, and the ``template_chars`` removed.

    ``templates`` is the output of ``find_templates`` and is computed from ``pages`` by default.
    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line.

    After template removal, markup heuristics remove boilerplate that recurrence cannot detect, such
    as reader comments or boilerplate on hosts with few pages. ``by_markup=False`` skips this step.

    The ``html`` is parsed in full, even if long, deeply nested or malformed; null or empty HTML
    yields empty text. Pages with a null ``url`` use only the markup heuristics. Duplicate rows get
    identical results, and empty input yields empty output. Other columns pass through, except that
    those with the same name as an added column are overwritten.
    """

    def extract_batch(
        html_batch: pa.Array, site_wide: pa.Array, recurring: pa.Array
    ) -> pa.Array:
        return _extract_articles(html_batch, site_wide, recurring, by_markup)

    template_col = unique_column_name(pages, "site")
    host_templates = (
        materialize(find_templates(pages)) if templates is None else templates
    )
    site_wide = F.col(template_col)["site_wide"]
    recurring = F.col(template_col)["recurring"]
    joined = join_lookup(
        pages,
        host_templates.select(
            "host", F.struct("site_wide", "recurring").alias(template_col)
        ),
        url_host(F.col("url")),
        "left",
        spread_by=["url", "html"],
        payload_bytes=F.octet_length("host")
        + 8 * (F.size(site_wide) + F.size(recurring)),
    )
    extract_udf = F.arrow_udf(
        extract_batch, "text string, template_chars long"
    ).asNondeterministic()
    extracted = with_struct_fields(
        joined, extract_udf("html", site_wide, recurring)
    ).drop(template_col)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
