"""Skew-resistant joins that prevent hot keys from overloading a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesift.session import create_small_df, estimate_size_bytes

MOST_BROADCAST_BYTES = 10 * 2**20
ROWS_PER_LANE = 100_000
SALT_BUCKETS_PER_PARTITION = 16
# Only the most frequent keys are salted. Any key past this limit holds under 0.01% of the rows and joins normally.
MAX_SALTED_KEYS = 10_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the equivalent of ``left.join(right, keys, how)``, salting the keys that are skewed in ``right``.

    Keys with more than ``ROWS_PER_LANE`` rows are split into salt buckets, and matching ``left`` rows are replicated
    for each bucket. Spark's built-in skew handling cannot split the nullable side of an outer join and ignores
    how many rows a key produces. ``how`` is ``inner``, ``left`` or ``right``. Pass ``sizes``, the keys of ``right``
    with their ``count``, if already computed.
    """
    keys = list(keys)
    sizes = right.groupBy(*keys).count() if sizes is None else sizes
    hot_keys = (
        sizes.filter(F.col("count") > ROWS_PER_LANE)
        .orderBy(F.desc("count"))
        .take(MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return left.join(right, keys, how)

    spark = right.sparkSession
    max_buckets = SALT_BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_counts = [
        (*key, min(math.ceil(size / ROWS_PER_LANE), max_buckets))
        for *key, size in hot_keys
    ]
    bucket_lookup = F.broadcast(
        create_small_df(spark, bucket_counts, sizes.schema.toDDL()).toDF(
            *keys, "_lanes"
        )
    )
    num_buckets = F.coalesce("_lanes", F.lit(1))
    replicated = left.join(bucket_lookup, keys, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )

    # Null keys never match, but a right join keeps their rows, so they need salting like any other key.
    hot_key_cols = [f"_hot_{key}" for key in keys]
    join_condition = [
        F.col(key).eqNullSafe(F.col(hot_key_col))
        for key, hot_key_col in zip(keys, hot_key_cols)
    ]
    right_with_counts = right.join(
        bucket_lookup.toDF(*hot_key_cols, "_lanes"), join_condition, "left"
    )
    # Hashing the partition ID spreads identical rows. Unlike a random salt, it is stable across task retries.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), "*"), num_buckets)
    salted = right_with_counts.withColumn("_lane", salt).drop("_lanes", *hot_key_cols)

    joined = replicated.join(
        salted.withColumn("_paired", F.lit(True)), [*keys, "_lane"], how
    )
    is_empty_bucket = F.col("_lanes").isNotNull() & F.col("_paired").isNull()
    return joined.filter(~is_empty_bucket).drop("_lanes", "_lane", "_paired")


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``rows`` to ``lookup``, which has one row per key of a stored table.

    A small lookup is broadcast to avoid shuffling ``rows``. Larger lookups use a salted join.
    """
    if estimate_size_bytes(lookup) <= MOST_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), "left")
    return salted_join(lookup, rows, keys, "right")
