"""Near-duplicate detection using SimHash fingerprints and exact search in a vantage-point tree."""

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from pricesift.errors import InputError
from pricesift.llm.components import connected_components
from pricesift.llm.rows import append_text_features, stage
from pricesift.llm.vantage import SHARD_SIZE, find_near_duplicate_links
from pricesift.operators.ordering import top_n_per_group
from pricesift.operators.skew import salted_join
from pricesift.session import materialize

_SHINGLES_PER_CHUNK = 2**15
# About 30 MB as a hash table.
MOST_BROADCAST_IDENTITIES = 2**18


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: words per shingle, maximum Hamming distance for a match, hash seed and shard size."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    shard_size: int = SHARD_SIZE

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.shard_size < 1
            or not 0 <= self.max_distance <= 64
        ):
            raise InputError(
                "SimHash needs a positive shingle length and shard size, and a distance of 0 to 64."
            )


def _compute_fingerprint(settings: SimHash, text: bytes) -> tuple[int]:
    words = text.lower().split()
    shingle_size = min(settings.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_digest, shingles, repeat(settings.seed))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_CHUNK)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return (
        int.from_bytes(
            np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
            "big",
            signed=True,
        ),
    )


def with_fingerprints(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Append a bigint ``fingerprint`` column of the bits set in more than half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. Text shorter than a shingle is treated
    as a single shingle. Text that is null or has no words gets fingerprint zero.
    """
    return append_text_features(
        docs, "text", "fingerprint bigint", partial(_compute_fingerprint, settings)
    )


def _document_key() -> Column:
    """Build a non-null composite key that distinguishes documents with duplicate ids and sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _assign_components(docs: DataFrame, settings: SimHash) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and the ``root`` fingerprint of its connected component."""
    hashed_df = with_fingerprints(docs.select("doc_id", "text"), settings)
    fingerprints_df = materialize(
        hashed_df.select(_document_key().alias("identity"), "fingerprint")
    )
    counts_df = materialize(fingerprints_df.groupBy("fingerprint").count())
    roots_df = connected_components(
        find_near_duplicate_links(counts_df, settings.max_distance, settings.shard_size)
    )
    joined_df = salted_join(
        roots_df.toDF("fingerprint", "root"),
        fingerprints_df,
        ["fingerprint"],
        "right",
        counts_df,
    )
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the connected component. Fingerprints are deduplicated before the
    search. Text that is null or has no words gets fingerprint zero and is matched like any other. Duplicate rows are
    all returned and counted. Rows with a null id are included, but ``component_id`` is null only if every id in the
    component is null. Empty input gives an empty result, and other columns are ignored. Long texts are not truncated.
    """
    members_df = materialize(
        _assign_components(docs, settings).select(
            "identity.doc_id", "fingerprint", "root"
        )
    )
    groups_df = materialize(
        members_df.groupBy("root").agg(
            F.min("doc_id").alias("component_id"), F.count("*").alias("count")
        )
    )
    joined_df = salted_join(
        groups_df, members_df, ["root"], "inner", groups_df.select("root", "count")
    )
    return joined_df.select(
        "doc_id", "fingerprint", "component_id", F.col("count").alias("component_size")
    )


def _deduplicate_by_identity(df: DataFrame) -> DataFrame:
    return top_n_per_group(df, ["identity"], ["identity"], 1).drop("place")


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties on both id and text are broken arbitrarily.
    If the keys to drop are few enough to broadcast, only the texts of exact duplicates are shuffled. Otherwise all
    texts are shuffled once, with exact duplicates merged beforehand.
    """
    key_counts_df = materialize(
        _assign_components(docs, settings).groupBy("root", "identity").count()
    )
    canonical_df = key_counts_df.groupBy("root").agg(
        F.min("identity").alias("identity"), F.lit(True).alias("stays")
    )
    flagged_df = key_counts_df.join(canonical_df, ["root", "identity"], "left")
    duplicate_keys_df = stage(
        flagged_df.filter("stays IS NULL OR count > 1").select("identity", "stays"),
        "duplicates",
    )
    keyed_df = docs.select(
        _document_key().alias("identity"), F.struct("*").alias("doc")
    )
    num_duplicate_keys, num_repeated_canonical_keys = duplicate_keys_df.agg(
        F.count("*"), F.count("stays")
    ).first()
    if num_duplicate_keys > MOST_BROADCAST_IDENTITIES:
        return (
            _deduplicate_by_identity(keyed_df)
            .join(canonical_df, "identity", "left_semi")
            .select("doc.*")
        )
    deduplicated_df = keyed_df.join(
        F.broadcast(duplicate_keys_df), "identity", "left_anti"
    )
    if num_repeated_canonical_keys:
        exact_duplicates_df = keyed_df.join(
            F.broadcast(duplicate_keys_df.filter("stays")), "identity", "left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            _deduplicate_by_identity(exact_duplicates_df)
        )
    return deduplicated_df.select("doc.*")
