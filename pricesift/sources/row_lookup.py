"""A bucketed copy of a static table that supports ``row_id`` lookups without a full scan."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesift.sources.ledger import Ledger, new_version_name

ROWS_PER_BUCKET = 2**15
_MAX_BUCKETS = 2**14
# Ids arrive in consecutive ranges, one page at a time, so each range of 256 ids hashes to the same bucket.
_RUN_BITS = 8


class RowLookup:
    """A copy of ``df`` at ``location``, bucketed and sorted by id. Written on first use of the given ``source``."""

    def __init__(self, df: DataFrame, source: str, location: str):
        ledger = Ledger(df.sparkSession, location)
        if ledger.state.get("source") != source:
            buckets = min(math.ceil(df.count() / ROWS_PER_BUCKET) or 1, _MAX_BUCKETS)
            version = new_version_name()
            bucketed_df = df.withColumn(
                "bucket", self._bucket(buckets)
            ).repartitionById(buckets, "bucket")
            bucketed_df.sortWithinPartitions("bucket", "row_id").write.parquet(
                f"{location}/{version}", partitionBy="bucket"
            )
            ledger.commit(source=source, buckets=buckets, current=version)
        self._buckets = ledger.state["buckets"]
        reader = df.sparkSession.read.schema(f"{df.schema.toDDL()}, bucket int")
        self._stored = reader.parquet(f"{location}/{ledger.state['current']}")

    @staticmethod
    def _bucket(buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(F.shiftright(F.col("row_id").cast("bigint"), _RUN_BITS)),
            F.lit(buckets),
        ).cast("int")

    def covering(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose ids are in ``keys_df``, pruning unrelated buckets and row groups."""
        bucket_col = self._bucket(self._buckets)
        bucket_ids, min_id, max_id = keys_df.agg(
            F.collect_set(bucket_col), F.min("row_id"), F.max("row_id")
        ).first()
        return self._stored.filter(
            F.col("bucket").isin(bucket_ids) & F.col("row_id").between(min_id, max_id)
        ).drop("bucket")
