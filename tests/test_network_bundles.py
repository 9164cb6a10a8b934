"""Identical rows are grouped into weighted examples for training, and every row still contributes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricesift.models import network as networks
from pricesift.models.base import LAYOUT
from pricesift.models.grids import NetworkGrid
from pricesift.models.network import Network, NetworkSettings
from pricesift.models.shard_passes import Shards
from pricesift.operators.features import FLAGGED_TAGS


def layouts(spark, count: int):
    """Generate synthetic rows at five depths. Shallow rows are the most common; deep rows match most often."""
    depth = F.least(F.pmod(F.hash("id"), F.lit(5)), F.pmod(F.xxhash64("id"), F.lit(5)))
    columns = dict.fromkeys(LAYOUT.columns, F.lit(0)) | {
        "row_id": F.col("id"),
        "depth": depth,
        # A tag for each depth lets even a tiny network give every layout its own probability.
        **{
            f"tag_is_{tag}": (depth == tag_depth).cast("int")
            for tag_depth, tag in enumerate(FLAGGED_TAGS, 1)
        },
        "match_with_user": (F.col("id") % 10 <= depth).cast("int"),
        "split": F.when(F.col("id") % 7 == 0, "validation").otherwise("train"),
    }
    return spark.range(count).withColumns(columns)


@pytest.fixture
def dealt(monkeypatch) -> list[tuple[int, int]]:
    """Record the number of weighted examples in each fit and the number of input rows they represent."""
    counts = []

    def spy_shards(examples_df, *args) -> Shards:
        counts.append(tuple(examples_df.agg(F.count("*"), F.sum("size")).first()))
        return Shards(examples_df, *args)

    monkeypatch.setattr(networks, "Shards", spy_shards)
    return counts


def test_bundling_bounds_example_count_and_loss_covers_all_rows(spark, dealt):
    df = layouts(spark, 1_500_000)
    network, curve, _ = Network.fit(
        df, LAYOUT, NetworkSettings(hidden=(8,), patience=3, learning_rate=0.03)
    )
    [(example_count, row_count)] = dealt
    assert example_count < 320_000 and row_count == 1_500_000

    groups = network.score(
        df.groupBy("split", "match_with_user", *LAYOUT.columns).count()
    ).toPandas()
    groups["share"] = (
        groups["count"]
        / groups.groupby(["split", "match_with_user"])["count"].transform("sum")
        / 2
    )
    losses = -groups.share * np.log(
        groups.proba.where(groups.match_with_user == 1, 1 - groups.proba)
    )
    [best] = [epoch for epoch in curve if epoch.is_best]
    assert [best.train_loss, best.validation_loss] == pytest.approx(
        losses.groupby(groups.split).sum(), rel=1e-5
    )

    train = groups[groups.split == "train"]
    expected = (train.share * train.match_with_user).groupby(
        train.depth
    ).sum() / train.groupby("depth").share.sum()
    assert train.groupby("depth").proba.first().tolist() == pytest.approx(
        expected.tolist(), abs=0.03
    )


def test_grid_search_scans_input_once(spark, monkeypatch):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(networks, "BUNDLE_SHARE", 2**-8)
    df = layouts(spark, 5000).where("split = 'train'")
    rows_read = spark.sparkContext.accumulator(0)
    grid = NetworkGrid(
        hidden=[(4,)],
        activation=["tanh"],
        alpha=[0.0],
        learning_rate=[0.01],
        max_passes=[1],
    )
    fit = grid.fitter(df.mapInArrow(count_rows, df.schema))
    assert [fit(settings).params["solver"] for settings in grid.points()] == [
        "adam",
        "sgd",
    ]
    assert rows_read.value == df.count()


def test_bundling_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(networks, "BUNDLE_SHARE", 2**-8)
    df = layouts(spark, 5000)
    settings = NetworkSettings(hidden=(4,), max_passes=1, shard_rows=100)
    baseline, repartitioned = (
        Network.fit(input_df, LAYOUT, settings).network
        for input_df in (df, df.repartition(3))
    )
    assert np.array_equal(baseline.weights, repartitioned.weights)
