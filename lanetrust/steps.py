"""Per-step row counts and durations, observed during the write to avoid a second pass."""

import logging
import time
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

STEPS_SCHEMA = "steps array<struct<step: string, rows: bigint, seconds: double>>"

_ALL = "all"
_current: ContextVar["StepLog | None"] = ContextVar("steps", default=None)
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepLog:
    months: Collection[str] = ()
    """Months for which separate row counts are collected."""
    _steps: list[tuple[str, dict[str, int], float]] = field(default_factory=list)

    @contextmanager
    def recording(self) -> Iterator[None]:
        """Record all ``measured`` steps that run inside the context in this log."""
        token = _current.set(self)
        try:
            yield
        finally:
            _current.reset(token)

    def entries(self, month: str = _ALL) -> list[dict]:
        """Return completed steps as ``STEPS_SCHEMA`` entries, with total or per-month row counts.

        Months are processed together, so they all report the same duration for a step. A step with
        no count for the month reports its total row count.
        """
        return [
            {
                "step": name,
                "rows": counts.get(month, counts.get(_ALL, 0)),
                "seconds": seconds,
            }
            for name, counts, seconds in self._steps
        ]


@contextmanager
def measured(name: str, df: DataFrame) -> Iterator[DataFrame]:
    """Record a step's metrics. The caller must write the yielded DataFrame once and in full."""
    if (step_log := _current.get()) is None:
        yield df
        return
    months = step_log.months if "month_key" in df.columns else ()
    month_counts = (
        F.count_if(F.col("month_key") == month).alias(month) for month in months
    )
    observation = Observation()
    start = time.perf_counter()
    yield df.observe(observation, F.count("*").alias(_ALL), *month_counts)
    seconds = round(time.perf_counter() - start, 3)
    counts = dict(observation.get)
    step_log._steps.append((name, counts, seconds))
    _log.info("%s: %d rows in %.1f s", name, counts.get(_ALL, 0), seconds)
