"""The append-only CSV log of training runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.sources.files import Folder
from pricesift.sources.ledger import Ledger, new_version_name
from pricesift.sources.tables import (
    TABLE_SCHEMAS,
    to_ddl,
    read_csv,
    require_columns,
    write_csv,
)

COLUMNS = TABLE_SCHEMAS["training_runs"]
SCHEMA = to_ddl(COLUMNS)


class TrainingLog:
    """The training log at ``location``. Each append writes new CSV files and never modifies existing ones."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._ledger = Ledger(spark, location)

    @property
    def _parts(self) -> dict[str, list[int]]:
        """The inclusive lower and upper ``entry_no`` bounds of each part."""
        return self._ledger.state.get("parts", {})

    @property
    def next_entry_no(self) -> int:
        """The next ``entry_no``, greater than any already logged."""
        return max((max_no for _, max_no in self._parts.values()), default=0) + 1

    def _read(self, parts: list[str]) -> DataFrame:
        return read_csv(
            self._spark, SCHEMA, *(f"{self._location}/{part}" for part in parts)
        )

    def read(self) -> DataFrame:
        """Read all log entries."""
        return self._read(list(self._parts))

    def append(self, entries_df: DataFrame, batch_col: Column | None = None) -> list:
        """Append entries idempotently, skipping any whose unique ``entry_no`` is already logged.

        All entries are written in one pass. Each ``batch_col`` value is committed separately, in ascending order.
        Returns the sorted batch values.
        """
        entries_df = require_columns(entries_df, COLUMNS, "The batch of training runs")
        batch_col = F.lit("") if batch_col is None else batch_col
        batch_ranges = sorted(
            entries_df.groupBy(batch_col)
            .agg(F.min("entry_no"), F.max("entry_no"))
            .collect()
        )
        if not batch_ranges:
            return []
        batch_ids, batch_mins, batch_maxes = zip(*batch_ranges)
        overlapping_parts = [
            part
            for part, (low, high) in self._parts.items()
            if low <= max(batch_maxes) and min(batch_mins) <= high
        ]
        new_df = (
            entries_df.join(self._read(overlapping_parts), "entry_no", "left_anti")
            if overlapping_parts
            else entries_df
        )

        version = new_version_name()
        numbered_df = new_df.withColumn(
            "batch_no", F.array_position(F.lit(list(batch_ids)), batch_col)
        )
        write_csv(numbered_df, f"{self._location}/{version}", "batch_no")
        written_partitions = Folder(self._spark, f"{self._location}/{version}").names()
        for batch_no, (_, min_no, max_no) in enumerate(batch_ranges, 1):
            if f"batch_no={batch_no}" in written_partitions:
                self._ledger.commit(
                    parts=self._parts
                    | {f"{version}/batch_no={batch_no}": [min_no, max_no]}
                )
        return list(batch_ids)
