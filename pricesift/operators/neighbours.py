"""A distributed k-nearest-neighbour join that scales on both sides.

1. Deduplicate feature vectors to remove hot keys. Each distinct query vector is searched once, and only the k
   training rows with the lowest ``row_id`` per vector can be selected.
2. Use a bounded sample to partition the feature space into cells with similar numbers of training points.
3. Bound each query's search radius by the distance to its k-th nearest sampled point, and route it to every cell
   within that radius, usually just its own. Cells with too many queries are split across several tasks.
4. Search one cell per task, then merge each query's results across cells.

The sample affects only partitioning, not the result.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesift.functions.evaluation import release_freed_memory
from pricesift.operators.boxes import KDTree
from pricesift.operators.features import BASIC_FEATURES
from pricesift.operators.ordering import top_n_per_group
from pricesift.operators.sampling import LABEL
from pricesift.operators.skew import salted_join
from pricesift.session import materialize, compute_num_partitions

DEFAULT_K = 3
# Target (min, max) number of training points per cell and of queries per task.
CELL_SIZES = (8_000, 250_000)
QUERIES_PER_TASK = (8_000, 250_000)
QUERY_BATCH_SIZE = 30_000
SAMPLE_PER_CELL = 256
# Approximate cap on the vectors collected from each side. The training sample (up to 32 MB) is sent to every task.
SAMPLE_LIMIT = 1_000_000

_NEIGHBOURS_TYPE = "array<struct<squared_distance: double, row_id: bigint, label: int>>"


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [np.asarray(rows[name], np.float64) for name in BASIC_FEATURES]
    )


@dataclass
class _CellPartitioner:
    """Routes training points and queries to tasks by cell. Array fields have one entry per cell."""

    cells: KDTree
    sample: KDTree
    k: int
    stays_home: np.ndarray
    tasks_per_cell: np.ndarray

    def cells_to_search(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, cell ids) that pair each query with the cells it must search.

        A query far from all points is routed to every cell, so the pair count can grow with the training set.
        """
        cell_ids = self.cells.homes(queries)
        local_indices = np.flatnonzero(self.stays_home[cell_ids])
        cross_cell_indices = np.flatnonzero(~self.stays_home[cell_ids])
        rows = [local_indices]
        cells = [cell_ids[local_indices]]
        buffered_count = len(local_indices)
        if len(cross_cell_indices):
            search_bounds = self.sample.nearest(queries[cross_cell_indices], self.k)[
                :, -1
            ]
            for cell, in_range_indices in self.cells.within_reach(
                queries[cross_cell_indices], search_bounds
            ):
                if buffered_count >= QUERY_BATCH_SIZE:
                    yield np.concatenate(rows), np.concatenate(cells)
                    rows, cells, buffered_count = [], [], 0
                rows.append(cross_cell_indices[in_range_indices])
                cells.append(np.full(len(in_range_indices), cell))
                buffered_count += len(in_range_indices)
        yield np.concatenate(rows), np.concatenate(cells)

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add ``task``. Points are replicated to all tasks of their cell; queries go to one task per searched cell."""
        task_offsets = np.cumsum(self.tasks_per_cell) - self.tasks_per_cell
        for batch in batches:
            queries = batch.filter(batch["row_id"].is_null())
            points = batch.filter(batch["row_id"].is_valid())

            for rows, cells in self.cells_to_search(_to_feature_matrix(queries)):
                tasks = (
                    task_offsets[cells]
                    + np.asarray(queries["ticket"])[rows] % self.tasks_per_cell[cells]
                )
                yield queries.take(rows).append_column(
                    "task", pa.array(tasks, pa.int32())
                )

            cell_ids = self.cells.homes(_to_feature_matrix(points))
            for replica in range(self.tasks_per_cell[cell_ids].max(initial=0)):
                rows = np.flatnonzero(replica < self.tasks_per_cell[cell_ids])
                yield points.take(rows).append_column(
                    "task", pa.array(task_offsets[cell_ids[rows]] + replica, pa.int32())
                )


def _build_partitioner(vectors: DataFrame, k: int, exact: bool) -> _CellPartitioner:
    """Derive cell boundaries from sampled training points, and per-cell task counts from sampled queries."""
    is_query = F.isnull("row_id")
    point_count, query_count = vectors.agg(
        F.count("row_id"), F.count_if(is_query)
    ).first()
    cell_count = compute_num_partitions(point_count, CELL_SIZES)
    sample_size = min(SAMPLE_PER_CELL * cell_count, SAMPLE_LIMIT)
    sample_fraction = F.when(is_query, sample_size / max(query_count, 1)).otherwise(
        sample_size / max(point_count, 1)
    )
    sample = (
        vectors.filter(F.col("ticket") / 2.0**63 <= sample_fraction)
        .toArrow()
        .sort_by("ticket")
    )
    points = sample.filter(sample["row_id"].is_valid())
    queries = sample.filter(sample["row_id"].is_null())

    # Splitting nodes in half produces leaves that are 50-100% full, so set the leaf size above the target average.
    cells = KDTree(
        _to_feature_matrix(points),
        math.ceil(1.5 * len(points) / cell_count),
        fill_space=True,
    )
    # In approximate mode, a query searches other cells only if its own may contain fewer than k points.
    is_local_only = np.array(
        [
            len(cells.leaves) == 1 or (not exact and len(leaf) >= k)
            for leaf in cells.leaves
        ]
    )
    partitioner = _CellPartitioner(
        cells,
        KDTree(_to_feature_matrix(points)),
        k,
        is_local_only,
        np.ones(len(cells.leaves), np.int64),
    )
    queries_per_cell = (
        np.bincount(cell_ids, minlength=len(cells.leaves))
        for _, cell_ids in partitioner.cells_to_search(_to_feature_matrix(queries))
    )
    estimated_load = sum(queries_per_cell) * (query_count / max(len(queries), 1))
    target_load = max(query_count, 1) / compute_num_partitions(
        query_count, QUERIES_PER_TASK
    )
    partitioner.tasks_per_cell += (estimated_load // (2 * target_load)).astype(np.int64)
    return partitioner


def _rebatch_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine ``batches`` into batches of about ``QUERY_BATCH_SIZE`` rows, preserving order."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= QUERY_BATCH_SIZE:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def _append_neighbours(
    queries: pa.RecordBatch, tree: KDTree, points: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    neighbour_count = min(k, len(points))
    matches = tree.nearest(_to_feature_matrix(queries), k)[:, :neighbour_count].ravel()
    matched_points = points.take(matches.imag.astype(np.int64))
    entries = pa.StructArray.from_arrays(
        [pa.array(matches.real), matched_points["row_id"], matched_points[LABEL]],
        ["squared_distance", "row_id", "label"],
    )
    offsets = pa.array(np.arange(len(queries) + 1) * neighbour_count, pa.int32())
    return queries.select(BASIC_FEATURES).append_column(
        "neighbours", pa.ListArray.from_arrays(offsets, entries)
    )


def _search_cell(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Yield a partition's queries with their ``neighbours``. Training points must come first, sorted by ``row_id``.

    Only the training points are held in memory; queries are streamed in batches.
    """
    vectors, points = [], []
    for batch in batches:
        batch_points = batch[: len(batch) - batch["row_id"].null_count]
        vectors.append(_to_feature_matrix(batch_points))
        # Copy the data so the batch's other columns can be freed.
        points.append(
            batch_points.select(["row_id", LABEL]).take(np.arange(len(batch_points)))
        )
        if len(batch_points) < len(batch):
            break
    else:
        return
    vectors = np.concatenate(vectors)
    points = pa.concat_batches(points)
    release_freed_memory()
    tree = KDTree(vectors)
    for queries in _rebatch_queries(chain([batch[len(batch_points) :]], batches)):
        release_freed_memory()
        yield _append_neighbours(queries, tree, points, k)


def select_eligible_points(rows: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Keep the first ``k`` of the valid ``rows`` per feature vector, as no others can be in a query's top ``k``."""
    return top_n_per_group(rows, BASIC_FEATURES, ["row_id"], k).select(
        *BASIC_FEATURES, "row_id", LABEL
    )


def with_neighbours(
    queries: DataFrame, training: DataFrame, k: int = DEFAULT_K, exact: bool = True
) -> DataFrame:
    """Add ``neighbours``: the ``k`` nearest training rows as (squared_distance, row_id, label), nearest first.

    Both sides need valid ``BASIC_FEATURES``, which are compared unscaled; ties are broken by lowest ``row_id``. If
    ``exact`` is false, a query searches only its own cell and may miss neighbours across a cell boundary.
    ``queries`` is read twice, so materialize it if it is expensive to compute.
    """
    distinct_queries = queries.groupBy(*BASIC_FEATURES).count()
    combined = select_eligible_points(training, k).unionByName(
        distinct_queries, allowMissingColumns=True
    )
    row_hash = F.shiftrightunsigned(F.xxhash64(*BASIC_FEATURES, "row_id"), 1)
    vectors = materialize(combined.withColumn("ticket", row_hash))

    partitioner = _build_partitioner(vectors, k, exact)
    routed = vectors.mapInArrow(
        partitioner.route, f"{vectors.schema.toDDL()}, task int"
    )
    vector_schema = queries.select(*BASIC_FEATURES).schema.toDDL()
    # Sorting improves spatial locality, so each query batch searches only part of the cell.
    results = (
        routed.repartitionById(int(partitioner.tasks_per_cell.sum()), "task")
        .select(*BASIC_FEATURES, "row_id", LABEL)
        .sortWithinPartitions(F.asc_nulls_last("row_id"), *BASIC_FEATURES)
        .mapInArrow(
            lambda batches: _search_cell(batches, k),
            f"{vector_schema}, neighbours {_NEIGHBOURS_TYPE}",
        )
    )
    if not partitioner.stays_home.all():
        nearest = F.slice(F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, k)
        results = results.groupBy(*BASIC_FEATURES).agg(nearest.alias("neighbours"))
    return salted_join(
        results,
        queries,
        BASIC_FEATURES,
        "inner",
        sizes=vectors.select(*BASIC_FEATURES, "count"),
    )


def nearest_other_rows(
    rows: DataFrame, k: int = DEFAULT_K, exact: bool = True
) -> DataFrame:
    """Return each valid training row's ``k`` nearest other rows with distance and label, one per rank (``place``)."""
    other_neighbours = F.filter(
        "neighbours", lambda neighbour: neighbour["row_id"] != F.col("row_id")
    )
    neighbour_lists = with_neighbours(
        rows.select("row_id", *BASIC_FEATURES), rows, k + 1, exact
    )
    return neighbour_lists.select(
        "row_id",
        F.posexplode(F.slice(other_neighbours, 1, k)).alias("index", "neighbour"),
    ).select(
        "row_id",
        (F.col("index") + 1).alias("place"),
        F.col("neighbour.row_id").alias("neighbour_id"),
        F.sqrt("neighbour.squared_distance").alias("distance"),
        F.col("neighbour.label").alias("neighbour_label"),
    )


def with_knn_proba(
    queries: DataFrame, training: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Add ``proba``: the fraction of positive labels among the ``k`` nearest neighbours, or null with no neighbours."""
    labels = F.col("neighbours.label")
    positive_fraction = F.try_divide(F.size(F.array_remove(labels, 0)), F.size(labels))
    return (
        with_neighbours(queries, training, k)
        .withColumn("proba", positive_fraction)
        .drop("neighbours")
    )
