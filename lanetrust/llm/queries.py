"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables.

Each ``_SQL`` constant is the DuckDB equivalent of the query defined above it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetrust.llm import (
    collocations,
    decontamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality,
    quality_classifier,
    site_templates,
    warc,
    warc_writer,
)
from lanetrust.llm.frames import keep_ids
from lanetrust.llm.minhash import MinHash
from lanetrust.session import new_scratch_path

SOURCE_WEIGHTS = mixing.cycle_weights(3, 1, 2)
TRAINING_MIX = mixing.MixConfig(budget=1.5, max_epochs=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def evaluate_quality_with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate document quality, using the documents labelled as good as the reference corpus."""
    reference_docs = keep_ids(
        docs.select("doc_id", "text"), labels.filter(F.col("quality") == 1)
    )
    return quality.evaluate_quality(docs, quality.fit_log_ratios(reference_docs, docs))


def held_out(folds: int = 4, fold: int = 2) -> Column:
    """Return a predicate that selects a deterministic holdout fold for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's length, symbol and repetition metrics, and whether it is kept."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality_with_labels(docs, labels)
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", "score")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout fold."""
    docs = read_table(spark, sf_dir, "documents")
    model = language.fit_language_model(docs.filter(~held_out()))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and locate the overlap."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mix_plan = mixing.plan_mix(
        read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS, TRAINING_MIX
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back to build an index."""
    archive_dir = new_scratch_path(spark, "archives")
    warc_writer.write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    headers = F.col("headers")
    content_length = F.col("http_headers")["content-length"].cast("long")
    header_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_archives(spark, archive_dir).select(
        warc_writer.page_id(F.col("record_id")).alias("page_id"),
        F.coalesce(F.length("payload"), content_length).alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), header_digest).alias("payload_digest"),
        "record_type",
        warc_writer.page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


PAGE_ARCHIVE_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_id, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
        strlen(payload) >= 100 AND first_id < page_id AS is_revisit
    FROM pages
)
"""


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences mentioned in each document and their combined terms."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).drop("text")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's article as plain text, with the site template removed."""
    extracted = site_templates.extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars", "template_chars")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group based on shared two-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return near_duplicates.group_near_duplicates(docs, MinHash(shingle_words=2))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, successor) AS shingle
    FROM (SELECT doc_id, len(words) n, unnest(words) word, unnest(words[2:]) successor FROM worded)
    WHERE successor IS NOT NULL OR n = 1
),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size
"""


def quality_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is good, training without the holdout labels."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    is_held_out = held_out(folds=5, fold=0)
    model = quality_classifier.fit_quality_model(docs, labels.filter(~is_held_out))
    predictions = quality_classifier.classify_quality(docs, model, threshold=0.3)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def strongest_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 2000 highest-scoring collocations of two to four words for each language."""
    scored_phrases = collocations.find_collocations(
        read_table(spark, sf_dir, "documents")
    )
    return collocations.get_top_collocations(scored_phrases, 2000)


STRONGEST_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)
),
counts AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT lang, unnest([w, w || x, w || x || y, w || x || y || z]) AS phrase
        FROM (
            SELECT lang, unnest(words) AS w, ' ' || unnest(words[2:]) AS x,
                ' ' || unnest(words[3:]) AS y, ' ' || unnest(words[4:]) AS z
            FROM pieces))
    WHERE phrase IS NOT NULL GROUP BY lang, phrase
),
candidates AS MATERIALIZED (FROM counts WHERE len(words) > 1 AND f >= 30),
inner_parts AS (
    SELECT lang, array_to_string(words[first:last], ' ') AS phrase, max(f) AS outer_f
    FROM candidates, range(1, 4) AS firsts(first), range(2, 5) AS lasts(last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words) GROUP BY ALL
),
scored AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r,
        (2000000 * c.f::HUGEINT // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) AS c
    JOIN counts AS head ON (head.lang, head.phrase) = (c.lang, array_to_string(c.words[:k], ' '))
    JOIN counts AS tail ON (tail.lang, tail.phrase) = (c.lang, array_to_string(c.words[k+1:], ' '))
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored LEFT JOIN inner_parts USING (lang, phrase)
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
WHERE 100 * coalesce(outer_f, 0) < 80 * a QUALIFY rank <= 2000
"""
