"""Test model training: held-out quality, persistence, promotion and resumable hyperparameter searches."""

import math
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.jobs import datasets, search, training
from pricesift.models import shard_passes, trees
from pricesift.models.base import BASIC, LAYOUT, PRICE
from pricesift.models.grids import TreeGrid
from pricesift.models.network import Network, NetworkSettings
from pricesift.models.perceptron import ACTIVATIONS, Architecture
from pricesift.models.store import BEST, LATEST, ModelStore, describe_model, load_model
from pricesift.models.trees import (
    BoostedClassifier,
    BoostedRegressor,
    BoostingSettings,
    build_balanced_bundles,
)
from pricesift.operators import skew
from pricesift.plans import learning
from pricesift.plans.inputs import table, table_path
from pricesift.sources.training_log import TrainingLog
from pricesift.streaming.pages import stream_predictions
from tests.brute_force import select_fields
from tests.helpers import assert_same_rows, collect_dicts, roc_auc, stored, write_table

# Model quality does not matter for tests of job bookkeeping, so keep the models small.
SMALL_BOOSTING_CONFIG = BoostingSettings(max_depth=3, trees=4)
SMALL_GRID = TreeGrid(
    feature_share=[1.0],
    learning_rate=[0.1],
    max_depth=[1, 4],
    trees=[3],
    row_share=[0.6],
)


def held_out(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["split"] == "test"]


def check_classifier(rows: list[dict]) -> None:
    page_splits = {(row["raw_data_id"], row["split"]) for row in rows}
    assert len(page_splits) == len(dict(page_splits))
    assert sum(split == "test" for _, split in page_splits) == math.ceil(
        len(page_splits) / 5
    )
    assert all(0 <= row["proba"] <= 1 for row in rows)
    assert roc_auc(held_out(rows)) >= 0.75


def ranked_pages(rows: list[dict], tiebreak_col: str) -> dict[int, list[dict]]:
    pages = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row["proba"], row[tiebreak_col])):
        pages[row["raw_data_id"]].append(row)
    return pages


@pytest.fixture(scope="module")
def training_set(data) -> str:
    return table_path(data, "training_rows")


@pytest.fixture(scope="module")
def boosted(spark, training_set, tmp_path_factory):
    return training.train_boosted_classifier(
        spark, training_set, str(tmp_path_factory.mktemp("models"))
    )


def test_boosted_trees_rank_held_out_pages_and_reload_unchanged(spark, boosted):
    rows = collect_dicts(boosted.rows)
    check_classifier(rows)
    preds_and_labels = [
        (row["proba"] > 0.5, row["match_with_user"]) for row in held_out(rows)
    ]
    assert boosted.report["f1_score"] == pytest.approx(
        2 * preds_and_labels.count((True, 1)) / sum(map(sum, preds_and_labels))
    )
    assert describe_model(spark, boosted.report["model"])["features"] == list(
        LAYOUT.columns
    )
    assert_same_rows(
        load_model(spark, boosted.report["model"]).score(boosted.rows.drop("proba")),
        rows,
    )


def test_bundles_balance_class_weights_regardless_of_partitioning(spark, data):
    features_df = LAYOUT.derive(table(spark, data, "training_rows"))
    bundles_df = build_balanced_bundles(features_df)
    weights = dict(bundles_df.groupBy("label").sum("weight").collect())
    assert weights == pytest.approx(
        {0: features_df.count() / 2, 1: features_df.count() / 2}
    )
    assert (
        build_balanced_bundles(features_df.repartition(5)).collect()
        == bundles_df.collect()
    )


@pytest.mark.parametrize("count", [300, 1_000_000])
def test_bundles_are_single_rows_or_within_weight_limit(spark, count):
    columns = dict.fromkeys(LAYOUT.columns, F.lit(0)) | {
        "match_with_user": (F.col("id") % 10 == 0).cast("int")
    }
    bundles_df = build_balanced_bundles(spark.range(count).withColumns(columns))
    max_weight, total_weight, bundle_count = bundles_df.agg(
        F.max("weight"), F.sum("weight"), F.count("*")
    ).first()
    assert total_weight == pytest.approx(count)
    assert bundle_count == count or (
        max_weight <= count * trees.BUNDLE_SHARE
        and bundles_df.rdd.getNumPartitions() > 1
    )


@pytest.mark.parametrize("activation", ACTIVATIONS)
def test_gradients_match_finite_differences(activation):
    rng = np.random.default_rng(0)
    architecture = Architecture(
        inputs=3, hidden=(5, 4), activation=activation, shops=4, shop_dimensions=2
    )
    weights = rng.normal(size=architecture.initial_weights(rng).size)
    inputs = rng.normal(size=(6, 3))
    shops = np.array([1, 1, 3] * 2)
    labels = np.arange(6) % 2
    sample_weights = rng.random(6)

    def compute_loss(params: np.ndarray) -> float:
        proba = architecture.probabilities(params, inputs, shops)
        penalty = (
            sum(np.square(layer).sum() for layer in architecture.unpack(params)[0])
            * 0.3
            / 2
        )
        return (
            penalty
            - np.sum(sample_weights * np.log(np.where(labels, proba, 1 - proba)))
        ) / len(labels)

    gradient = np.zeros_like(weights)
    for indices, values in architecture.gradients(
        weights, inputs, shops, labels, sample_weights, alpha=0.3
    ):
        gradient[indices] = values
    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


@pytest.mark.parametrize(
    "job", [training.train_basic_network, training.train_extended_network]
)
def test_networks_rank_held_out_pages_and_score_identical_features_equally(
    spark, training_set, tmp_path, job
):
    scored_df, report = job(spark, training_set, str(tmp_path))
    rows = collect_dicts(scored_df)
    model = load_model(spark, str(tmp_path))
    check_classifier(rows)
    assert (
        scored_df.groupBy(*model.features.columns)
        .agg(F.count_distinct("proba").alias("n"))
        .where("n > 1")
        .isEmpty()
    )
    assert_same_rows(model.score(scored_df.drop("proba").repartition(3)), rows)
    assert report["top1_accuracy"] <= report["top3_accuracy"]
    assert sum(report["label_counts"].values()) == len(rows)


def test_network_is_invariant_to_task_size_aggregation_depth_and_embedding_join(
    spark, training_set, monkeypatch
):
    df = training.load_train_test_split(spark, training_set, BASIC)
    # Use sparse shop indices that reach the last entry of a large embedding table.
    shop_columns = {
        "shop_index": F.pmod("raw_data_id", F.lit(7)).cast("int") * 50_000,
        "shop_count": F.lit(300_001),
    }
    settings = NetworkSettings(
        hidden=(8,), max_passes=2, shard_rows=2000, shop_dimensions=2
    )
    baseline_model, baseline_curve, _ = Network.fit(
        df.withColumns(shop_columns), BASIC, settings
    )
    assert len(np.unique(baseline_model.shop_vectors, axis=0)) == 7 + 1

    monkeypatch.setattr(shard_passes, "AVERAGED_AT_ONCE", 2)
    monkeypatch.setattr(shard_passes, "SHARDS_PER_TASK", (2, 3))
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", 0)
    multilevel_model, multilevel_curve, _ = Network.fit(
        df.repartition(3).withColumns(shop_columns), BASIC, settings
    )
    assert np.allclose(multilevel_model.weights, baseline_model.weights, atol=1e-4)
    assert [epoch.train_loss for epoch in multilevel_curve] == pytest.approx(
        [epoch.train_loss for epoch in baseline_curve], rel=1e-4
    )


def test_sharded_training_stops_when_loss_plateaus(spark, training_set):
    df = training.load_train_test_split(spark, training_set, BASIC)
    shard_rows = df.where("split = 'train'").count() // 32
    settings = NetworkSettings(
        hidden=(16,),
        shard_rows=shard_rows,
        batch_size=32,
        learning_rate=0.03,
        tolerance=1e-3,
    )
    network, curve, _ = Network.fit(df, BASIC, settings)
    losses = [epoch.train_loss for epoch in curve]
    assert settings.patience < len(losses) < settings.max_passes
    assert min(losses[: -settings.patience]) - min(losses) < 5 * settings.tolerance
    check_classifier(collect_dicts(network.score(df)))


def test_shop_embedding_model_scores_every_row(spark, data):
    rows = collect_dicts(learning.train_shop_embedding_model(spark, data))
    assert len(rows) == len(stored(data, "training_rows"))
    assert {row["split"] for row in rows} == {"train", "test"}
    check_classifier(rows)


def test_regressor_beats_mean_baseline_on_both_input_formats(
    spark, small_data, tmp_path
):
    datasets.build_regression_dataset(
        spark, table_path(small_data, "export_lines"), f"{tmp_path}/dataset"
    )
    for source in (table_path(small_data, "training_rows"), f"{tmp_path}/dataset"):
        scored_df, report = training.train_regressor(
            spark,
            source,
            f"{tmp_path}/models",
            replace(SMALL_BOOSTING_CONFIG, row_share=1.0),
        )
        scored_pdf = scored_df.toPandas()
        squared_errors = (scored_pdf.predicted - scored_pdf.target) ** 2
        is_train = scored_pdf.split == "train"
        assert (~is_train).sum() == math.ceil(len(scored_pdf) / 5)
        assert squared_errors[is_train].mean() < 0.99 * scored_pdf.target[is_train].var(
            ddof=0
        )
        assert report["test"]["mse"] == pytest.approx(squared_errors[~is_train].mean())
        assert report["all_rows"]["r2"] == pytest.approx(
            1 - squared_errors.mean() / scored_pdf.target.var(ddof=0)
        )
        assert spark.read.csv(
            f"{report['model']}/scatter_plot", header=True
        ).count() == len(scored_pdf)


def test_regressor_distinguishes_close_prices_and_evaluates_on_new_data(
    spark, boosted, tmp_path
):
    def make_dataset(offset: int):
        price = 99.0 + F.col("id") % 2 * 8
        constant_features = dict.fromkeys(PRICE.columns, F.lit(0))
        return spark.range(20).withColumns(
            constant_features | {"value_clean": price, "target": price + offset}
        )

    def evaluate(model_path: str, df) -> dict:
        dataset_path = f"{tmp_path}/{len(list(tmp_path.iterdir()))}"
        df.write.parquet(dataset_path)
        return training.evaluate_regressor(
            spark, model_path, dataset_path, f"{tmp_path}/out"
        ).report

    model = BoostedRegressor.fit(
        make_dataset(0), BoostingSettings(trees=2, row_share=1.0)
    )
    assert {
        round(row.predicted, 6) for row in model.score(make_dataset(0)).collect()
    } == {99, 107}
    saved_path = ModelStore(spark, f"{tmp_path}/models").publish(model)
    expected = {"evaluated": 20, "rmse": 2, "mae": 2, "r2": 0.75}
    assert select_fields(
        evaluate(saved_path, make_dataset(2)), *expected
    ) == pytest.approx(expected)
    for model_path, df, expected_error in (
        (saved_path, make_dataset(0).drop("depth"), "lacks: depth"),
        (saved_path, make_dataset(0).drop("target"), "lacks target"),
        (f"{tmp_path}/absent", make_dataset(0), "no saved model"),
        (boosted.report["model"], make_dataset(0), "is a classifier"),
    ):
        with pytest.raises(InputError, match=expected_error):
            evaluate(model_path, df)


def test_only_a_strictly_better_model_is_promoted(spark, training_set, tmp_path):
    def run(settings: BoostingSettings) -> dict:
        return training.train_and_promote(
            spark, training_set, str(tmp_path), settings
        ).report

    reports = weak, strong, tied = (
        run(BoostingSettings(max_depth=0, trees=1)),
        run(SMALL_BOOSTING_CONFIG),
        run(SMALL_BOOSTING_CONFIG),
    )
    store = ModelStore(spark, str(tmp_path))
    assert [report["promoted"] for report in reports] == [True, True, False]
    assert [report["incumbent_f1"] for report in reports] == [
        None,
        weak["f1_score"],
        strong["f1_score"],
    ]
    assert (store.resolve(BEST), store.resolve(LATEST)) == (
        strong["model"],
        tied["model"],
    )
    assert len(describe_model(spark, tied["model"])["input_example"]) == 5

    log_df = TrainingLog(spark, f"{tmp_path}/training_log").read().orderBy("entry_no")
    assert log_df.select("f1_score", "model_path").collect() == [
        (round(report["f1_score"], 3), report["model"]) for report in reports
    ]

    store.point("lost", BEST)
    assert select_fields(
        run(BoostingSettings(max_depth=0, trees=1)), "incumbent_f1", "promoted"
    ) == {"incumbent_f1": None, "promoted": True}


def test_storage_error_aborts_promotion_but_corrupt_champion_is_replaced(
    spark, small_data, tmp_path, monkeypatch
):
    def run() -> dict:
        training_path = table_path(small_data, "training_rows")
        return training.train_and_promote(
            spark, training_path, str(tmp_path), BoostingSettings(max_depth=1, trees=1)
        ).report

    def raise_io_error(*args):
        raise Py4JJavaError(
            "failed on purpose", spark._jvm.java.io.IOException("Connection reset")
        )

    champion_path = run()["model"]
    with monkeypatch.context() as patch, pytest.raises(Py4JJavaError):
        patch.setattr(BoostedClassifier, "load_state", raise_io_error)
        run()
    assert ModelStore(spark, str(tmp_path)).resolve(BEST) == champion_path

    for file in Path(champion_path).glob("state/data/*.parquet"):
        file.write_text("corrupted on purpose")
    assert select_fields(run(), "incumbent_f1", "promoted") == {
        "incumbent_f1": None,
        "promoted": True,
    }


def test_grid_search_prefers_lower_params_on_ties_and_supports_validation_split(
    spark, training_set, tmp_path
):
    # The learning rate does not affect the first tree, so both grid points tie.
    grid = replace(SMALL_GRID, learning_rate=[0.1, 0.01], max_depth=[3], trees=[1])
    trials_df = search.tune_boosted_trees(
        spark, training_set, str(tmp_path), grid, validate=True
    ).rows
    assert sorted(
        trials_df.select("learning_rate", "test_pages", "is_best").collect()
    ) == [(0.01, 80, True), (0.1, 80, False)]
    assert (
        describe_model(spark, str(tmp_path))["training_set"]["location"] == training_set
    )


@pytest.mark.parametrize("room", [6, 8])
def test_cross_validation_refits_params_with_best_mean_f1(
    spark, data, training_set, tmp_path, monkeypatch, room
):
    monkeypatch.setattr(search, "CONCURRENT_JOBS", room)
    trials_pdf = search.cross_validate(
        spark, training_set, str(tmp_path), SMALL_GRID
    ).rows.toPandas()
    by_depth = trials_pdf.groupby("max_depth")
    assert set(by_depth.fold_rows.sum()) == {
        LAYOUT.derive(table(spark, data, "training_rows")).count()
    }
    assert list(trials_pdf.mean_f1) == pytest.approx(
        list(by_depth.f1_score.transform("mean"))
    )
    assert list(trials_pdf.is_best) == list(
        trials_pdf.mean_f1 == trials_pdf.mean_f1.max()
    )
    assert trials_pdf.mean_f1.max() >= 0.3
    assert (
        load_model(spark, str(tmp_path)).params["max_depth"]
        == by_depth.f1_score.mean().idxmax()
    )


def test_model_families_are_ranked_by_saved_model_accuracy(
    spark, training_set, tmp_path
):
    ranking = search.compare_families(
        spark, training_set, str(tmp_path), SMALL_BOOSTING_CONFIG, forest_trees=20
    ).rows.collect()
    assert [
        row.place
        for row in sorted(ranking, key=lambda row: (-row.top3_accuracy, row.family))
    ] == [1, 2, 3]
    test_df = training.load_train_test_split(spark, training_set, LAYOUT).where(
        "split = 'test'"
    )
    for row in ranking:
        pages = ranked_pages(
            collect_dicts(load_model(spark, f"{tmp_path}/{row.family}").score(test_df)),
            "row_id",
        ).values()
        hits = [
            any(
                candidate["value_clean"] == page[0]["price_user"]
                for candidate in page[:3]
            )
            for page in pages
        ]
        assert (row.test_pages, row.top3_accuracy) == (len(hits), np.mean(hits))
        assert row.top3_accuracy >= 0.5
