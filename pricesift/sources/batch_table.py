"""An incrementally updated table that applies each batch exactly once.

Each batch is written as a new part, so the write cost does not grow with the table. Parts are merged by key on read.
To keep reads cheap, parts of the same generation are compacted into one as they accumulate (tiered compaction), so
each row is rewritten a logarithmic number of times in total.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricesift.errors import InputError
from pricesift.sources.files import Folder
from pricesift.sources.ledger import Ledger, new_version_name
from pricesift.sources.table_kinds import KINDS, TableKind

PARTS_PER_GENERATION = 16


class BatchTable:
    """A merge-on-read table at ``location`` whose batches have the given ``schema``."""

    def __init__(
        self, spark: SparkSession, location: str, kind: TableKind, schema: StructType
    ):
        self._spark = spark
        self._location = location
        self._kind = kind
        self._schema = schema
        self._ledger = Ledger(spark, location)
        if self._ledger.state and self._ledger.state.get("kind") != kind.name:
            raise InputError(f"{location} already holds the output of another job.")

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "BatchTable | None":
        """Open the table at ``location`` from its ledger metadata, or return None if it is not a batch table."""
        state = Ledger(spark, location).state
        if "kind" not in state:
            return None
        return cls(
            spark, location, KINDS[state["kind"]], StructType.fromJson(state["schema"])
        )

    @property
    def applied(self) -> list[str]:
        """The ids of the committed batches."""
        return self._ledger.state.get("applied", [])

    @property
    def _generations(self) -> list[list[str]]:
        return self._ledger.state.get("generations", [])

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        return self._kind.view(
            self._merged(
                [part for generation in self._generations for part in generation]
            )
        )

    def write_parts(
        self, df: DataFrame, batch_col: Column, batch_ids: Sequence[str]
    ) -> dict[str, str]:
        """Write ``df`` in one pass, as one uncommitted part per ``batch_col`` value in ``batch_ids``."""
        version = new_version_name()
        if batch_ids:
            numbered_df = df.withColumn(
                "batch_no", F.array_position(F.lit(list(batch_ids)), batch_col)
            )
            numbered_df.write.parquet(
                f"{self._location}/{version}", partitionBy="batch_no"
            )
        parts = {
            batch_id: f"{version}/batch_no={batch_no}"
            for batch_no, batch_id in enumerate(batch_ids, 1)
        }
        for part in parts.values():
            Folder(self._spark, f"{self._location}/{part}").create()
        return parts

    def commit_parts(self, parts: Mapping[str, str]) -> None:
        """Commit written parts in order, so an interruption leaves the table consistent up to the last commit."""
        for batch_id, part in parts.items():
            self._commit(part, [*self.applied, batch_id])

    def apply(
        self, df: DataFrame, batch_col: Column, batch_ids: Sequence[str]
    ) -> list[str]:
        """Apply the batches in ``df`` that are not yet committed, and return their ids."""
        pending_ids = [
            batch_id for batch_id in batch_ids if batch_id not in self.applied
        ]
        self.commit_parts(
            self.write_parts(
                df.filter(batch_col.isin(pending_ids)), batch_col, pending_ids
            )
        )
        return pending_ids

    def apply_micro_batch(self, df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently. Only the latest batch can be replayed, so only its id is stored."""
        if str(batch_id) in self.applied:
            # The streaming query's state only advances if the batch is fully consumed.
            df.write.format("noop").mode("append").save()
        else:
            self._commit(self._write(df), [str(batch_id)])

    def _write(self, df: DataFrame) -> str:
        part = new_version_name()
        df.write.parquet(f"{self._location}/{part}")
        return part

    def _merged(self, parts: list[str]) -> DataFrame:
        paths = [f"{self._location}/{part}" for part in parts]
        return self._kind.merge(self._spark.read.schema(self._schema).parquet(*paths))

    def _commit(self, part: str, applied: list[str]) -> None:
        generations = [*map(list, self._generations), []]
        for generation in generations:
            generation.append(part)
            if len(generation) < PARTS_PER_GENERATION:
                break
            part = self._write(self._merged(generation))
            generation.clear()
        self._ledger.commit(
            kind=self._kind.name,
            applied=applied,
            generations=generations if generations[-1] else generations[:-1],
            schema=self._schema.jsonValue(),
        )
