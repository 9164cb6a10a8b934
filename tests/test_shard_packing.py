"""Tests for network training overhead: shard packing and garbage collection pauses between tasks."""

import subprocess
import sys
from contextlib import closing

import numpy as np
import pytest
from pyspark import cloudpickle

from pricesift.models import shard_passes
from pricesift.models.perceptron import Architecture
from pricesift.models.shard_passes import ShardTrainer, Shards, OptimiserState

# Simulate a reused Python worker: run two tasks in one process, then trigger garbage collection.
WORKER_SCRIPT = """
import gc, pickle, sys, weakref

run = pickle.load(sys.stdin.buffer)
loaded = len(gc.get_objects())
list(run(0, []))
assert len(gc.get_objects()) < loaded / 100

def cycle(): pass
cycle.itself, left_behind = cycle, weakref.ref(cycle)
list(run(1, []))
del cycle
gc.collect()
assert left_behind() is None
"""


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_packs_complete_ordered_shards_without_aggregation(
    spark, configure, monkeypatch, batch_rows
):
    def capture_plan(shards_df, waves):
        plans.append(shards_df._jdf.queryExecution().optimizedPlan().toString())
        return original(shards_df, waves)

    plans, original = [], shard_passes._stored_by_wave
    monkeypatch.setattr(shard_passes, "_stored_by_wave", capture_plan)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    # The shard key (`ticket`) has duplicates, and 19 shards are spread across 8 tasks.
    columns = (
        "id % 101 - 50",
        "array(float(-id), 2F)",
        "int(id % 5)",
        "int(id % 4)",
        "id + 1",
    )
    examples_df = (
        spark.range(500)
        .selectExpr(*columns)
        .toDF("ticket", "inputs", "shop", "cell", "size")
    )
    with closing(Shards(examples_df, 19, 1)) as shards:
        packed_shards = shards._waves[0].collect()

    rows = sorted(examples_df.collect())
    assert sorted(shard.shard for shard in packed_shards) == list(range(19))
    for shard in packed_shards:
        _, inputs, shops, cells, sizes = zip(
            *(row for row in rows if row.ticket % 19 == shard.shard)
        )
        assert shard.inputs == np.array(inputs, np.float32).tobytes()
        assert shard.cells == np.array(cells, np.int8).tobytes()
        assert shard.shops == np.array(
            shops, np.int32
        ).tobytes() and shard.own_shops == sorted(set(shops))
        assert shard.sizes == np.array(sizes, np.int64).tobytes()
    assert "Aggregate" not in plans[0]


def test_gc_between_tasks_skips_loaded_modules_but_frees_new_objects():
    state = OptimiserState(np.zeros((4, 7), np.float32), None)
    trainer = ShardTrainer(
        Architecture(1, (2,), "tanh", 1, 0), "adam", 0.0, 1, np.ones(2), 0.1, state
    )
    subprocess.run(
        [sys.executable, "-c", WORKER_SCRIPT],
        input=cloudpickle.dumps(trainer.run),
        check=True,
        timeout=300,
    )
