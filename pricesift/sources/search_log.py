"""Write and read the text log of a running hyperparameter search."""

import time
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.operators.tuning_logs import format_progress, format_result
from pricesift.sources.files import Folder
from pricesift.sources.ledger import new_version_name


class SearchLog:
    """A new log in ``folder`` for a search over ``total_steps`` parameter sets, starting with progress for step 0.

    Not every file system supports appends, so the small file is rewritten in full on each update.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model_name: str, total_steps: int
    ):
        self._folder = Folder(spark, folder)
        self._name = f"{new_version_name()}.log"
        self._model_name = model_name
        self._steps = total_steps
        self._started = time.monotonic()
        self._done, self._text = 0, ""
        self.location = f"{self._folder.location}/{self._name}"
        self._append(self._progress())

    def _progress(self) -> str:
        return format_progress(
            self._model_name, self._done, self._steps, time.monotonic() - self._started
        )

    def _append(self, *entries: str) -> None:
        self._text += "".join(f"{entry}\n" for entry in entries)
        self._folder.replace_text(self._name, self._text)

    def add_result(self, params: dict[str, Any], metrics: dict[str, float]) -> None:
        """Log the result for one parameter set, followed by the updated progress."""
        self._done += 1
        self._append(format_result(self._model_name, params, metrics), self._progress())

    def close(self, params: dict[str, Any], metrics: dict[str, float]) -> None:
        """Log the best parameters and their top-3 accuracy as the final line."""
        self._append(
            f"Best top-3 accuracy {metrics['top3_accuracy']:.3f} with {params!r}"
        )


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``path``, ``length`` and ``content`` of each log file in ``folder``."""
    return spark.read.format("binaryFile").load(folder)


def extract_complete_lines(files_df: DataFrame) -> DataFrame:
    """Return ``log_id``, ``log``, ``line_no`` and ``line`` for each newline-terminated line from ``read_log_files``."""
    lines = F.split(F.make_valid_utf8(F.col("content").cast("string")), r"\r\n?|\n")
    logs_df = files_df.select(
        F.substring_index("path", "/", -1).alias("log"), lines.alias("lines")
    )
    complete_lines_df = logs_df.select(
        "log", F.posexplode(F.slice("lines", 1, F.size("lines") - 1))
    )
    return complete_lines_df.selectExpr(
        "xxhash64(log) AS log_id", "log", "pos + 1L AS line_no", "col AS line"
    )
