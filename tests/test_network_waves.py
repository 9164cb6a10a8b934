"""Convergence and invariants of training in waves (groups of shards processed one group at a time)."""

from contextlib import closing
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.jobs import training
from pricesift.models import shard_passes
from pricesift.models.base import BASIC
from pricesift.models.network import Examples, Network, NetworkSettings
from pricesift.models.shard_passes import SHARDS_PER_WAVE_SETTING, Shards
from pricesift.operators import skew
from pricesift.session import materialize


@pytest.fixture(scope="module")
def eight_shards(spark, data):
    shop_cols = {
        "shop_index": F.pmod("raw_data_id", F.lit(7)).cast("int"),
        "shop_count": F.lit(7),
    }
    df = materialize(
        training.load_train_test_split(
            spark, f"{data}/training_rows.parquet", BASIC
        ).withColumns(shop_cols)
    )
    shard_rows = df.where("split = 'train'").count() // 8 + 1
    return (
        df,
        BASIC,
        NetworkSettings(
            hidden=(8,), max_passes=1, shard_rows=shard_rows, shop_dimensions=2
        ),
    )


def test_multi_wave_epoch_lowers_loss_and_reports_final_model_loss(
    eight_shards, configure
):
    _, [one_wave_epoch], _ = Network.fit(*eight_shards)
    configure({SHARDS_PER_WAVE_SETTING: "3"})
    network, [three_wave_epoch], _ = Network.fit(*eight_shards)
    assert three_wave_epoch.train_loss < one_wave_epoch.train_loss - 0.01

    scored = (
        network.score(eight_shards[0].where("split = 'train'"))
        .select("match_with_user", "proba")
        .toPandas()
    )
    losses = -np.log(scored.proba.where(scored.match_with_user == 1, 1 - scored.proba))
    assert three_wave_epoch.train_loss == pytest.approx(
        losses.groupby(scored.match_with_user).mean().mean(), rel=1e-4
    )


def test_more_shards_lower_epoch_loss_with_default_config(eight_shards):
    df, features, settings = eight_shards
    copies_df = df.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(3))))
    _, [baseline], _ = Network.fit(df, features, settings)
    _, [replicated], _ = Network.fit(
        copies_df.withColumn("row_id", F.expr("4 * row_id + copy")), features, settings
    )
    assert replicated.train_loss < baseline.train_loss - 0.01


def test_joined_and_broadcast_shop_embeddings_give_same_model(
    eight_shards, configure, monkeypatch
):
    configure({SHARDS_PER_WAVE_SETTING: "4"})
    broadcast_model, [broadcast_epoch], _ = Network.fit(*eight_shards)
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", 0)
    joined_model, [joined_epoch], _ = Network.fit(*eight_shards)
    assert np.allclose(joined_model.weights, broadcast_model.weights, atol=1e-5)
    assert joined_epoch.train_loss == pytest.approx(
        broadcast_epoch.train_loss, rel=1e-5
    )


def test_extra_epochs_do_not_plan_extra_queries(spark, eight_shards, configure):
    def get_next_query_id() -> int:
        return spark.range(1)._jdf.queryExecution().id()

    def count_planned_queries(epochs: int) -> int:
        start_id = get_next_query_id()
        assert (
            len(
                Network.fit_examples(
                    examples, replace(settings, max_passes=epochs)
                ).curve
            )
            == epochs
        )
        return get_next_query_id() - start_id

    df, features, settings = eight_shards
    configure({SHARDS_PER_WAVE_SETTING: "4"})
    examples = Examples.of(df, features, with_shops=True)
    assert count_planned_queries(1) == count_planned_queries(3)


def test_small_wave_has_one_partition_per_shard(spark, configure):
    configure({"spark.sql.files.minPartitionNum": "2"})
    df = spark.range(200).selectExpr(
        "array(1F) AS inputs", "0 AS shop", "0 AS cell", "1 AS size", "id AS ticket"
    )
    with closing(Shards(df, 20, 1)) as shards:
        joined_df = shards._with_own_vectors(
            shards._waves[0], np.zeros((1, 4, 2), np.float32)
        )
        for wave_rdd in (*shards._planned, joined_df.rdd):
            assert wave_rdd.glom().map(len).collect() == [1] * 10


def test_fit_decodes_shards_once_and_unpersists_them(spark, eight_shards, monkeypatch):
    def count_rows(batches):
        for batch in batches:
            decoded.add(len(batch))
            yield batch

    def spy_stored_by_wave(*args):
        return [
            wave_df.mapInArrow(count_rows, wave_df.schema)
            for wave_df in original(*args)
        ]

    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    df, features, settings = eight_shards
    decoded = spark.sparkContext.accumulator(0)
    original = shard_passes._stored_by_wave
    before = get_cached_rdd_ids()
    monkeypatch.setattr(shard_passes, "_stored_by_wave", spy_stored_by_wave)
    assert len(Network.fit(df, features, replace(settings, max_passes=3)).curve) == 3
    assert decoded.value == 8 and get_cached_rdd_ids() <= before


def test_rejects_zero_shards_per_wave(eight_shards, configure):
    configure({SHARDS_PER_WAVE_SETTING: "0"})
    with pytest.raises(InputError, match="at least 1"):
        Network.fit(*eight_shards)
