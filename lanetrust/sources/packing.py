"""Bin packing of unsplittable files to balance input size across tasks."""

from collections.abc import Iterable
from heapq import heapreplace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrust.session import run_concurrently, create_literal_df

FILE_OPEN_COST_BYTES = 4096
"""Fixed overhead of opening a file, regardless of its size."""
GREEDY_FILES_PER_TASK = 8
"""Number of large files, and of small-file buckets, collected and broadcast per task."""


def assign_to_least_loaded(sizes: Iterable[float], n_tasks: int) -> list[int]:
    """Greedily assign each size, in order, to the least-loaded task and return the task indices."""
    load_heap = [(0, task) for task in range(n_tasks)]
    assignments = []
    for size in sizes:
        load, task = load_heap[0]
        heapreplace(load_heap, (load + size, task))
        assignments.append(task)
    return assignments


def repartition_by_size(files_df: DataFrame) -> DataFrame:
    """Repartition rows with ``path`` and ``length`` by file size. Pass a materialized DataFrame.

    The largest files are assigned individually, in descending size order. Each remaining file is at
    most an eighth of a task's share; these are hashed into buckets, which are assigned to the
    least-loaded tasks.
    """
    spark = files_df.sparkSession
    max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    costs_df = files_df.selectExpr(
        "path", f"nvl(length, 0) + {FILE_OPEN_COST_BYTES} AS cost"
    )
    (n_files, total_cost), largest_files = run_concurrently(
        spark,
        lambda: costs_df.selectExpr("count(*)", "nvl(sum(cost), 0)").first(),
        lambda: dict(
            costs_df.orderBy(F.desc("cost"), "path").take(
                GREEDY_FILES_PER_TASK * max_tasks
            )
        ),
    )
    n_tasks = max(min(max_tasks, n_files), 1)
    n_buckets = GREEDY_FILES_PER_TASK * n_tasks
    bucket_cost = (total_cost - sum(largest_files.values())) / n_buckets
    assignments = assign_to_least_loaded(
        [*largest_files.values(), *[bucket_cost] * n_buckets], n_tasks
    )

    file_tasks_df = create_literal_df(
        spark, zip(largest_files, assignments), "path string, own_task int"
    )
    bucket_tasks_df = create_literal_df(
        spark, enumerate(assignments[len(largest_files) :]), "lot int, lot_task int"
    )
    return (
        files_df.withColumn("lot", F.pmod(F.hash("path"), n_buckets))
        .join(F.broadcast(bucket_tasks_df), "lot")
        .join(F.broadcast(file_tasks_df), "path", "left")
        .repartitionById(n_tasks, F.coalesce("own_task", "lot_task"))
        .select(*files_df.columns)
    )
