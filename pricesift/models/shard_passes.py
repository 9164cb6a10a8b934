"""Run one pass (epoch) of data-parallel network training with parameter averaging.

Rows are randomly assigned to equally sized shards. Each shard runs mini-batch gradient descent from the same state,
and the results are averaged: layer weights across all shards, and each shop embedding across the shards containing that
shop. A task processes several shards one at a time, so the result does not depend on the number of tasks and each task
can be retried independently.

A pass processes shards in sequential rounds called waves, each starting from the previous wave's averaged state. More
data therefore gives a pass more sequential optimiser steps, rather than just more shards to average.

Training runs thousands of short waves, so shards are serialised once into the bytes that tasks need. Each wave is read
as an RDD, which unlike a DataFrame needs no query planning for each new state. The serialised shards stay cached on
the executors until training ends, so only the first pass decodes the stored shards.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.functions.evaluation import freeze_gc_once
from pricesift.models.perceptron import SOLVERS, Architecture
from pricesift.operators import skew
from pricesift.operators.metrics import PROBA_LIMITS
from pricesift.operators.sampling import SEED
from pricesift.session import (
    materialize,
    create_isolated_session,
    compute_num_partitions,
    new_scratch_path,
)

SHARDS_PER_TASK = (1, 64)
# Averaging more shards than this barely improves the update, so splitting them into several waves converges faster.
NARROW_WAVE_SIZE = 10
# Each wave is a Spark job. Once a pass has this many, waves get more shards instead and can use a larger cluster.
MAX_NARROW_WAVES = 32
# Waves run sequentially, so when there are several, each uses one task per shard up to this limit.
TASKS_PER_WAVE = 12
# Enough for about a thousand full tasks. Can be overridden per session to suit the cluster size.
SHARDS_PER_WAVE = 2**16
SHARDS_PER_WAVE_SETTING = "spark.pricesift.networks.shardsPerWave"
# Fan-in of the tree aggregation, which limits how many task results any process holds at once.
AVERAGED_AT_ONCE = 16
# By default, Spark would pack a wave's small files into a few partitions and leave the other cores idle.
_ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


class OptimiserState(NamedTuple):
    """Weights, momentum and variance: three rows in ``layers``, and three per shop embedding in ``vectors``."""

    layers: np.ndarray
    vectors: np.ndarray | None


class _Sums(NamedTuple):
    """Partial sums over shards: optimiser states weighted by training row count, and losses by split and label."""

    rows: np.ndarray
    losses: np.ndarray
    layers: np.ndarray
    shops: np.ndarray
    shop_rows: np.ndarray
    vectors: np.ndarray

    def plus(self, other: "_Sums") -> "_Sums":
        shops = np.union1d(self.shops, other.shops)
        shop_rows = np.zeros(len(shops))
        embeddings = np.zeros(
            (len(shops), self.vectors.size // len(self.shops)), np.float32
        )
        for partial in (self, other):
            indices = shops.searchsorted(partial.shops)
            shop_rows[indices] += partial.shop_rows
            embeddings[indices] += partial.vectors.reshape(embeddings[indices].shape)
        return _Sums(*map(np.add, self[:3], other[:3]), shops, shop_rows, embeddings)


def _merge_task_sums(by_task: Iterable[tuple[int, tuple]]) -> tuple:
    """Merge per-task ``_Sums`` in task order. Returns a plain tuple, which can be deserialised without this module."""
    return tuple(
        reduce(
            _Sums.plus, (_Sums(*sums) for _, sums in sorted(by_task, key=itemgetter(0)))
        )
    )


_ARRAY_DTYPES = {
    "inputs": np.float32,
    "cells": np.int8,
    "shops": np.int32,
    "sizes": np.int64,
}
_PACKED_SHARD_SCHEMA = ", ".join(
    ["shard int", "own_shops array<int>", *(f"{name} binary" for name in _ARRAY_DTYPES)]
)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches sorted by ``shard`` at shard boundaries, yielding (shard ID, slice) pairs."""
    for batch in batches:
        for shard_id, start, size in zip(
            *np.unique(batch["shard"], return_index=True, return_counts=True)
        ):
            yield shard_id, batch.slice(start, size)


def _pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted examples into one row per shard, storing arrays as bytes so Spark passes them through unconverted."""
    for shard_id, chunks in groupby(_pieces(batches), itemgetter(0)):
        batch = pa.concat_batches([chunk for _, chunk in chunks])
        columns = batch["inputs"].flatten(), batch["cell"], batch["shop"], batch["size"]
        arrays = {
            name: np.asarray(column.to_numpy(), dtype)
            for (name, dtype), column in zip(_ARRAY_DTYPES.items(), columns)
        }
        keys = {
            "shard": pa.array([shard_id], pa.int32()),
            "own_shops": [np.unique(arrays["shops"])],
        }
        yield pa.record_batch(
            keys | {name: [values.tobytes()] for name, values in arrays.items()}
        )


@dataclass(frozen=True)
class ShardTrainer:
    """Evaluates the loss of the pass's initial weights on each shard, then continues training from ``state``.

    The initial weights are sent to the tasks as a fourth row of the state.
    """

    architecture: Architecture
    solver: str
    alpha: float
    batch_size: int
    label_weights: np.ndarray
    rate: float
    state: OptimiserState
    steps_done: int = 0

    def _train(self, shard: Row) -> _Sums:
        inputs, split_label_codes, row_shops, counts = (
            np.frombuffer(shard[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
        )
        inputs = inputs.reshape(len(split_label_codes), -1)
        labels = split_label_codes % 2
        shops, shop_indices = np.unique(row_shops, return_inverse=True)
        network = replace(self.architecture, shops=len(shops))
        embeddings = (
            np.array(shard["vectors"], np.float32)
            if self.state.vectors is None
            else self.state.vectors[shops]
        )
        embedding_state = embeddings.reshape(
            len(shops), 4, network.shop_dimensions
        ).swapaxes(0, 1)
        state, [initial_weights] = np.vsplit(
            np.hstack(
                [
                    self.state.layers,
                    embedding_state.reshape(4, embedding_state.size // 4),
                ]
            ),
            [3],
        )

        probabilities = network.probabilities(
            initial_weights, inputs, shop_indices
        ).clip(*PROBA_LIMITS)
        losses = np.bincount(
            split_label_codes,
            -counts * np.log(np.where(labels, probabilities, 1 - probabilities)),
            minlength=4,
        )

        columns = (
            inputs,
            shop_indices,
            labels.astype(np.float32),
            self.label_weights[labels] * counts.astype(np.float32),
        )
        rng = np.random.default_rng([SEED, self.steps_done, shard["shard"]])
        train_indices = rng.permutation(np.flatnonzero(split_label_codes < 2))
        columns = [column.take(train_indices, axis=0) for column in columns]
        for step, start in enumerate(
            range(0, len(train_indices), self.batch_size), self.steps_done + 1
        ):
            batch = (column[start : start + self.batch_size] for column in columns)
            for positions, gradient in network.gradients(state[0], *batch, self.alpha):
                SOLVERS[self.solver](state, positions, gradient, step, self.rate)

        layers, embeddings = np.hsplit(
            state * len(train_indices), [self.state.layers.shape[1]]
        )
        state_by_shop = embeddings.reshape(embedding_state[:3].shape).swapaxes(0, 1)
        return _Sums(
            np.array([len(train_indices)]),
            losses,
            layers.ravel(),
            shops,
            np.full(len(shops), len(train_indices)),
            state_by_shop,
        )

    def run(
        self, partition_id: int, shards: Iterable[Row]
    ) -> Iterator[tuple[int, tuple]]:
        """Train on a partition's shards and yield its ID with their merged sums. Empty partitions yield nothing."""
        freeze_gc_once()
        shard_sums = map(self._train, shards)
        if first := next(shard_sums, None):
            yield partition_id, tuple(reduce(_Sums.plus, shard_sums, first))


def _stored_by_wave(shards: DataFrame, waves: int) -> list[DataFrame]:
    """Store shards partitioned round-robin into ``waves``. Each wave reads only its own files, one task per file."""
    if waves == 1:
        return [materialize(shards)]
    spark = shards.sparkSession
    path = new_scratch_path(shards.sparkSession, "shards")
    shards.withColumn("wave", F.col("shard") % waves).write.partitionBy("wave").parquet(
        path
    )
    reader = create_isolated_session(spark, _ONE_TASK_PER_FILE_CONF).read.schema(
        shards.schema
    )
    return [reader.parquet(f"{path}/wave={wave}") for wave in range(waves)]


class Shards:
    """Training examples packed into one row per shard.

    Each example has ``inputs``, ``shop``, ``cell`` (2 * held_out + label), ``ticket`` (a random sharding key) and
    ``size`` (the number of identical rows it represents).
    """

    def __init__(self, examples_df: DataFrame, count: int, steps_per_shard: int):
        spark = examples_df.sparkSession
        if (
            max_wave_size := int(
                spark.conf.get(SHARDS_PER_WAVE_SETTING, str(SHARDS_PER_WAVE))
            )
        ) < 1:
            raise InputError(f"{SHARDS_PER_WAVE_SETTING} must be at least 1.")
        num_waves = max(
            math.ceil(count / max_wave_size),
            min(count // NARROW_WAVE_SIZE, MAX_NARROW_WAVES),
        )
        wave_size = math.ceil(count / num_waves)
        self._tasks = max(
            compute_num_partitions(wave_size, SHARDS_PER_TASK),
            min(wave_size, TASKS_PER_WAVE) if num_waves > 1 else 1,
        )
        self._steps_per_wave = steps_per_shard
        self.steps_per_pass = num_waves * steps_per_shard

        sharded_df = examples_df.withColumn(
            "shard", F.pmod("ticket", F.lit(count)).cast("int")
        )
        sort_cols = "shard", "ticket", "inputs", "shop", "cell", "size"
        sorted_df = (
            sharded_df.repartitionById(num_waves * self._tasks, "shard")
            .sortWithinPartitions(*sort_cols)
            .drop("ticket")
        )
        self._waves = _stored_by_wave(
            sorted_df.mapInArrow(_pack_shards, _PACKED_SHARD_SCHEMA), num_waves
        )
        self._planned = [
            wave_df.drop("own_shops").rdd.persist(StorageLevel.MEMORY_AND_DISK)
            for wave_df in self._waves
        ]

    def close(self) -> None:
        """Unpersist the shards cached on the executors."""
        for wave_rdd in self._planned:
            wave_rdd.unpersist()

    def _with_own_vectors(
        self, wave_df: DataFrame, embeddings: np.ndarray
    ) -> DataFrame:
        """Join each shard to the embeddings of only the shops it contains."""
        states = pa.ListArray.from_arrays(
            np.arange(len(embeddings) + 1) * embeddings[0].size, embeddings.ravel()
        )
        embedding_table = pa.table(
            {"shop": np.arange(len(embeddings), dtype=np.int32), "state": states}
        )
        shard_shops_df = wave_df.select("shard", F.explode("own_shops").alias("shop"))
        joined_df = skew.salted_join(
            wave_df.sparkSession.createDataFrame(embedding_table),
            shard_shops_df,
            ["shop"],
            "inner",
        )
        shard_embeddings = F.flatten(
            F.sort_array(F.collect_list(F.struct("shop", "state")))["state"]
        ).alias("vectors")
        # Shard IDs in a wave are strided by the wave count, so partitioning by raw ID could leave some partitions empty.
        index_in_wave = F.expr(f"int(shard DIV {len(self._waves)})")
        return wave_df.join(
            joined_df.groupBy("shard").agg(shard_embeddings), "shard"
        ).repartitionById(self._tasks, index_in_wave)

    def run_pass(self, trainer: ShardTrainer) -> tuple[OptimiserState, np.ndarray]:
        """Run one pass. Return the new state and the initial state's loss sums by split (train, validation) and label."""
        initial_state = trainer.state
        state = trainer.state
        losses = np.zeros((2, 2))
        for wave in range(len(self._waves)):
            task_state = OptimiserState(
                np.vstack([state.layers, initial_state.layers[:1]]),
                np.hstack([state.vectors, initial_state.vectors[:, :1]]),
            )
            steps_done = trainer.steps_done + wave * self._steps_per_wave
            state, wave_losses = self._run_wave(
                wave, replace(trainer, state=task_state, steps_done=steps_done)
            )
            losses += wave_losses
        return state, losses

    def _run_wave(
        self, wave: int, trainer: ShardTrainer
    ) -> tuple[OptimiserState, np.ndarray]:
        """Run one wave. Shop embeddings go in the task closure if small enough to broadcast, and are joined otherwise."""
        (layers, embeddings), num_partitions, shards_rdd = (
            trainer.state,
            self._tasks,
            self._planned[wave],
        )
        if embeddings.nbytes > skew.MOST_BROADCAST_BYTES:
            shards_rdd = (
                self._with_own_vectors(self._waves[wave], embeddings)
                .drop("own_shops")
                .rdd
            )
            trainer = replace(trainer, state=OptimiserState(layers, None))
        results_rdd = shards_rdd.mapPartitionsWithIndex(trainer.run)
        while num_partitions > AVERAGED_AT_ONCE:
            num_partitions = math.ceil(num_partitions / AVERAGED_AT_ONCE)
            results_rdd = results_rdd.groupBy(
                lambda result: result[0] // AVERAGED_AT_ONCE, num_partitions
            ).mapValues(_merge_task_sums)

        layers = layers[:3]
        embeddings = embeddings[:, :3].copy()
        if not (results := results_rdd.collect()):
            return OptimiserState(layers, embeddings), np.zeros((2, 2))
        sums = _Sums(*_merge_task_sums(results))
        if sums.rows.any():
            layers = (sums.layers / sums.rows).astype(np.float32).reshape(3, -1)
        is_trained = sums.shop_rows > 0
        embedding_sums = sums.vectors.reshape(len(sums.shops), *embeddings.shape[1:])
        embeddings[sums.shops[is_trained]] = (
            embedding_sums[is_trained] / sums.shop_rows[is_trained, None, None]
        )
        return OptimiserState(layers, embeddings), sums.losses.reshape(2, 2)
