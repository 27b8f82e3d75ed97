"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last return a subset of their input rows with every column unchanged, regardless
of column names or nulls. All stages accept an empty DataFrame, and none truncates text.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetrust.llm import decontamination, language, mixing, near_duplicates
from lanetrust.llm.queries import (
    SOURCE_WEIGHTS,
    TRAINING_MIX,
    evaluate_quality_with_labels,
    read_table,
)
from lanetrust.session import build_session, intermediates, materialize_with_cleanup

MIN_LANGUAGE_SCORE = 0.5


def _apply_filter(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``filter_fn``, packing the original columns into a struct so they are not overwritten."""
    return filter_fn(docs.select("doc_id", "text", F.struct("*").alias("row"))).select(
        "row.*"
    )


def filter_quality(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or unlike the good examples in ``labels``.

    Duplicate rows are kept or dropped together.
    """
    labels = read_table(spark, input_dir, "labels")
    return _apply_filter(
        docs, lambda df: evaluate_quality_with_labels(df, labels).filter("kept")
    )


def filter_language(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or scores below ``MIN_LANGUAGE_SCORE``.

    Documents without ``lang`` are scored like any other, and duplicate rows are kept or dropped
    together. If no document has a ``lang``, there is no training data, so every document that
    contains a letter is kept.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(language.has_letter())
    is_confident = F.col("score") >= MIN_LANGUAGE_SCORE
    return _apply_filter(
        docs, lambda df: language.identify_languages(df, model).filter(is_confident)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop near-duplicates (80 percent overlap in five-word shingles), keeping the first document.

    Null and empty texts never match and are kept. Duplicate rows are reduced to one.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a ``benchmark`` item.

    Null and empty texts count as uncontaminated. Rows with the same id are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, input_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Build the training mix, with one row per sampled copy of a document and a zero-based ``epoch``.

    A null source is treated as a separate source, null and empty texts have zero weight, and
    duplicate rows count as separate documents. The columns from ``mixing.plan_mix`` are also added,
    overwriting any with the same name.
    """
    return mixing.apply_mix_plan(mixing.plan_mix(docs, SOURCE_WEIGHTS, TRAINING_MIX))


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory.

    Once a stage's output is written, its intermediate data and the previous output are deleted.
    """

    def run_stages(stages: list[tuple[str, Callable]]) -> DataFrame:
        if not stages:
            return read_table(spark, input_dir, "documents")
        *upstream, (_, stage_fn) = stages
        return materialize_with_cleanup(
            lambda: stage_fn(spark, run_stages(upstream), input_dir)
        )

    return run_stages(STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "inputs", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the mix")
    args = parser.parse_args()
    with intermediates():
        run(build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
