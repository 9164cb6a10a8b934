"""Test cluster-specific conditions: task failures, workers without the package, and a shared scratch directory."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import TaskContext, cloudpickle

from pricesift.errors import InputError
from pricesift.models import shard_passes
from pricesift.operators import neighbours, sampling, skew
from pricesift.operators.candidates import find_candidates
from pricesift.operators.features import drop_invalid
from pricesift.operators.ordering import with_row_index
from pricesift.plans.inputs import table
from pricesift.session import get_scratch_root
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "operator",
    [
        sampling.split_pages,
        sampling.oversample,
        neighbours.nearest_other_rows,
        lambda df: with_row_index(df, ["depth", "row_id"], "position"),
    ],
)
def test_task_retries_do_not_change_results(
    spark, small_data, as_on_a_cluster, monkeypatch, operator
):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed on purpose")

    monkeypatch.setattr(skew, "ROWS_PER_LANE", 20)
    df = drop_invalid(table(spark, small_data, "training_rows"))
    flaky_df = df.repartition(3, "row_id").mapInArrow(
        fail_at_end_of_first_attempt, df.schema
    )
    assert_same_rows(operator(flaky_df), operator(df))


def test_workers_run_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps(
        [
            find_candidates.__wrapped__,
            shard_passes.ShardTrainer,
            neighbours._CellPartitioner,
        ]
    )
    worker_script = """
import pickle, sys, pyarrow
sys.modules["pricesift"] = None
find_candidates, *_ = pickle.load(sys.stdin.buffer)
assert len(find_candidates(pyarrow.array(["<b>5</b>"]), pyarrow.array(["7"])).flatten()) == 2
"""
    subprocess.run(
        [sys.executable, "-c", worker_script], input=pickled, cwd=tmp_path, check=True
    )


def make_fake_cluster_session(
    conf: dict[str, str], checkpoint_dirs: list[str]
) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    checkpoint_dirs = []
    assert (
        get_scratch_root(
            make_fake_cluster_session(
                {"spark.checkpoint.dir": "hdfs:///scratch"}, checkpoint_dirs
            )
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_cluster_session({}, checkpoint_dirs))
    assert checkpoint_dirs == ["hdfs:///scratch"]
