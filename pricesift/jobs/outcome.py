"""Job result type and reporting helpers."""

import json
import logging
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

logger = logging.getLogger("pricesift")


class Outcome(NamedTuple):
    """A job's main output DataFrame and a report of the run's metrics and paths."""

    rows: DataFrame
    report: dict[str, Any]


def finish_job(summary: str, df: DataFrame, /, **report: Any) -> Outcome:
    """Log a job's report and return its ``Outcome``."""
    logger.info("%s: %s", summary, json.dumps(report, default=str))
    return Outcome(df, report)


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a function that gets its row count after a write, without an extra scan."""
    observation = Observation()
    return (
        df.observe(observation, F.count("*").alias("rows")),
        lambda: observation.get["rows"],
    )
