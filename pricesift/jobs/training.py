"""Jobs that train a single model, evaluate it on held-out data and save it as a new version.

Each job returns all the rows it used, with their split assignment and the model's predictions.
"""

import json
import time
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.functions.numbers import is_finite
from pricesift.jobs.outcome import Outcome, finish_job, logger
from pricesift.models.assessment import evaluate_scores, assess_rows
from pricesift.models.base import (
    BASIC,
    EXTENDED,
    FILLED_PRICE,
    LAYOUT,
    PRICE,
    UNSCALED,
    FeatureSet,
    Model,
)
from pricesift.models.interactions import (
    FactorisationSettings,
    PenaltyGrid,
    ShopInteractions,
)
from pricesift.models.neighbour_vote import NeighbourVote
from pricesift.models.network import Network, NetworkSettings
from pricesift.models.packaged import PackagedClassifier
from pricesift.models.scoring import PageScorer
from pricesift.models.store import (
    BEST,
    LATEST,
    SHOP_ENCODING,
    ModelStore,
    find_model,
    load_model,
)
from pricesift.models.tree_count import fit_with_early_stopping
from pricesift.models.trees import (
    BoostedClassifier,
    BoostedRegressor,
    BoostingSettings,
    build_balanced_bundles,
)
from pricesift.operators.labelling import PAGE_COLUMNS, build_text_training_set
from pricesift.operators.metrics import DECISION_THRESHOLD, error_metrics, alias_metrics
from pricesift.operators.profiling import find_inconsistent_page_prices
from pricesift.operators.sampling import (
    HOLD_OUT_WITH_VALIDATION,
    TEST,
    TRAIN,
    UNSEEN,
    VALIDATION,
    part,
    split_pages,
    split_rows,
    split_shops_and_pages,
)
from pricesift.operators.shops import shop_encoding, with_shop_index
from pricesift.session import (
    map_concurrently,
    materialize,
    run_concurrently,
    create_small_df,
    spread,
    new_scratch_path,
)
from pricesift.sources import training_log
from pricesift.sources.ledger import new_version_name, publishing
from pricesift.sources.tables import (
    TABLE_SCHEMAS,
    read_pages,
    read_table,
    require_columns,
    write_csv,
    write_parquet,
)
from pricesift.sources.training_sets import read_regression_rows, read_training_set

BASIC_NETWORK = NetworkSettings(hidden=(128, 64, 32))
EXTENDED_NETWORK = NetworkSettings(hidden=(512, 256, 128, 64, 32), batch_size=512)
SHOP_NETWORK = NetworkSettings(
    hidden=(128, 64),
    shop_dimensions=16,
    max_passes=100,
    patience=5,
    tolerance=0.0,
    rate_decay=1,
    learning_rate=0.01,
)
REGRESSOR_SETTINGS = BoostingSettings(row_share=1.0)
MAX_TREES_SETTINGS = BoostingSettings(trees=250)
EXAMPLE_ROWS = 5
LOGGED_DECIMALS = 3


def load_train_test_split(
    spark: SparkSession, training_set: str, features: FeatureSet
) -> DataFrame:
    """Load the valid rows of a training set, derive ``features`` and hold out 20% of the pages for testing."""
    return split_pages(features.derive(read_training_set(spark, training_set)))


def scored(model: Model, df: DataFrame) -> DataFrame:
    """Score training rows with the model, repartitioning first to use all cores."""
    return model.score(spread(df, "row_id"))


def train_knn(spark: SparkSession, training_set: str, models: str) -> Outcome:
    """Train the k-nearest-neighbours classifier (k=3) and evaluate it on 20% of the rows."""
    df = split_rows(UNSCALED.derive(read_training_set(spark, training_set)))
    model_path = ModelStore(spark, models).publish(NeighbourVote.fit(part(df, TRAIN)))
    scored_df = materialize(load_model(spark, model_path).score(part(df, TEST)))
    predictions_df = scored_df.withColumn(
        "predicted", (F.col("proba") > DECISION_THRESHOLD).cast("int")
    )
    result_df = predictions_df.unionByName(part(df, TRAIN), allowMissingColumns=True)
    return finish_job(
        "Trained the neighbour classifier",
        result_df,
        model=model_path,
        **assess_rows(scored_df),
    )


def train_regressor(
    spark: SparkSession,
    dataset: str,
    models: str,
    settings: BoostingSettings = REGRESSOR_SETTINGS,
) -> Outcome:
    """Train a boosted-tree regressor for the confirmed price on a regression dataset or a training set."""
    df = split_rows(read_regression_rows(spark, dataset))
    model_path = ModelStore(spark, models).publish(
        BoostedRegressor.fit(part(df, TRAIN), settings, PRICE)
    )
    predictions_df = materialize(
        scored(load_model(spark, model_path), df).select(
            "row_id", "target", "split", "predicted"
        )
    )

    metric_exprs = error_metrics("predicted", "target")
    test_metrics, overall_metrics, _ = run_concurrently(
        spark,
        lambda: part(predictions_df, TEST)
        .agg(*alias_metrics(metric_exprs, "mse", "rmse", "mae"))
        .first()
        .asDict(),
        lambda: predictions_df.agg(*alias_metrics(metric_exprs, "rmse", "mae", "r2"))
        .first()
        .asDict(),
        lambda: write_csv(predictions_df, f"{model_path}/scatter_plot"),
    )
    return finish_job(
        "Trained the price regressor",
        predictions_df,
        model=model_path,
        test=test_metrics,
        all_rows=overall_metrics,
    )


def evaluate_regressor(
    spark: SparkSession, model: str, dataset: str, output: str
) -> Outcome:
    """Evaluate a saved regressor on all rows of a regression dataset and write the predictions with their targets."""
    model_path = find_model(spark, model)
    regressor = load_model(spark, model_path)
    df = read_table(spark, dataset)
    if not isinstance(regressor, BoostedRegressor):
        raise InputError(
            f"The model at {model_path} is a classifier and predicts no prices."
        )
    require_columns(df, ["target"], f"The dataset at {dataset}")
    predictions_df = regressor.score(df).drop(*regressor.features.columns)
    with publishing(spark, output) as version_path:
        output_df = write_parquet(predictions_df, version_path)
    metrics = output_df.agg(
        *alias_metrics(
            error_metrics("predicted", "target"), "evaluated", "rmse", "mae", "r2"
        )
    ).first()
    return finish_job(
        "Evaluated the price regressor",
        output_df,
        model=model_path,
        **metrics.asDict(),
        folder=version_path,
    )


def _train_network(
    spark: SparkSession,
    training_set: str,
    models: str,
    features: FeatureSet,
    settings: NetworkSettings,
) -> Outcome:
    raw_df = load_train_test_split(spark, training_set, UNSCALED)
    df = features.derive(raw_df)
    (network, learning_curve, label_counts), inconsistent_page_count = run_concurrently(
        spark,
        lambda: Network.fit(df, features, settings),
        find_inconsistent_page_prices(part(df, TEST)).count,
    )
    metrics = evaluate_scores(
        network.score_candidates(spread(part(raw_df, TEST), "row_id")), "close"
    )
    return finish_job(
        f"Trained the {features.name} network",
        scored(network, df),
        model=ModelStore(spark, models).publish(network, metrics=metrics),
        passes=len(learning_curve),
        train_loss=min(epoch.train_loss for epoch in learning_curve),
        label_counts=label_counts,
        test_pages_with_several_prices=inconsistent_page_count,
        **metrics,
    )


def train_basic_network(
    spark: SparkSession,
    training_set: str,
    models: str,
    settings: NetworkSettings = BASIC_NETWORK,
) -> Outcome:
    """Train a neural classifier on the four basic features and evaluate it on 20% of the pages."""
    return _train_network(spark, training_set, models, BASIC, settings)


def train_extended_network(
    spark: SparkSession,
    training_set: str,
    models: str,
    settings: NetworkSettings = EXTENDED_NETWORK,
) -> Outcome:
    """Train a deeper neural classifier on the twelve extended features and evaluate it on 20% of the pages."""
    return _train_network(spark, training_set, models, EXTENDED, settings)


def train_shop_network(
    spark: SparkSession,
    training_set: str,
    shops: str,
    models: str,
    settings: NetworkSettings = SHOP_NETWORK,
) -> Outcome:
    """Train a neural classifier with shop embeddings, using early stopping on the validation loss."""
    source_df = FILLED_PRICE.derive(read_training_set(spark, training_set))
    shops_df = read_table(spark, shops, TABLE_SCHEMAS["shops"])
    store = ModelStore(spark, models)
    version = new_version_name()
    model_path = store.folder(version)
    split_df, encoding_df = run_concurrently(
        spark,
        lambda: split_pages(source_df, HOLD_OUT_WITH_VALIDATION),
        lambda: write_parquet(
            shop_encoding(source_df, shops_df), f"{model_path}/{SHOP_ENCODING}"
        ),
    )
    df = with_shop_index(spread(split_df, "row_id"), encoding_df)
    network, learning_curve, _ = Network.fit(df, FILLED_PRICE, settings)
    metrics = assess_rows(network.score(part(df, TEST)))

    network.save(
        spark,
        model_path,
        metrics=metrics,
        learning_curve=[epoch._asdict() for epoch in learning_curve],
    )
    store.point(version, LATEST)
    return finish_job(
        "Trained the shop network",
        network.score(df),
        model=model_path,
        **metrics,
        curve=learning_curve,
    )


def train_boosted_classifier(
    spark: SparkSession,
    training_set: str,
    models: str,
    settings: BoostingSettings = BoostingSettings(),
) -> Outcome:
    """Train the boosted-tree classifier used for inference and evaluate it on 20% of the pages."""
    df = load_train_test_split(spark, training_set, LAYOUT)
    fit_start = time.monotonic()
    model = BoostedClassifier.fit(build_balanced_bundles(part(df, TRAIN)), settings)
    fit_end = time.monotonic()
    metrics = assess_rows(scored(model, part(df, TEST)))
    timings = {
        "fit": round(fit_end - fit_start, 1),
        "scoring": round(time.monotonic() - fit_end, 1),
    }
    model_path = ModelStore(spark, models).publish(model, metrics=metrics)
    return finish_job(
        "Trained the boosted classifier",
        scored(model, df),
        model=model_path,
        **metrics,
        seconds=timings,
    )


def choose_tree_count(
    spark: SparkSession,
    training_set: str,
    models: str,
    settings: BoostingSettings = MAX_TREES_SETTINGS,
    patience: int = 5,
) -> Outcome:
    """Train boosted trees with early stopping on 10% of the training pages and save the model at its best iteration.

    Training stops after patience consecutive trees without a new lowest validation loss, or at settings.trees.
    """
    df = split_pages(
        LAYOUT.derive(read_training_set(spark, training_set)), HOLD_OUT_WITH_VALIDATION
    )
    train_bundles, validation_bundles, validation_page_count = run_concurrently(
        spark,
        lambda: build_balanced_bundles(part(df, TRAIN)),
        lambda: build_balanced_bundles(part(df, VALIDATION)),
        part(df, VALIDATION).select("raw_data_id").distinct().count,
    )
    model, learning_curve = fit_with_early_stopping(
        train_bundles, validation_bundles, settings, patience
    )
    metrics = assess_rows(scored(model, part(df, TEST)))
    model_path = ModelStore(spark, models).publish(
        model, metrics=metrics, learning_curve=[s._asdict() for s in learning_curve]
    )
    report = {
        "trees": model.params["trees"],
        "validation_pages": validation_page_count,
        **metrics,
    }
    return finish_job(
        "Chose the number of trees",
        scored(model, df),
        model=model_path,
        **report,
        curve=learning_curve,
    )


def _publish_interactions(
    spark: SparkSession, models: str, model: ShopInteractions, **notes: Any
) -> str:
    store = ModelStore(spark, models)
    version = store.save(model, **notes)
    write_parquet(model.shop_effects(), f"{store.folder(version)}/shop_effects")
    store.point(version, LATEST)
    return store.folder(version)


def train_shop_interactions(
    spark: SparkSession,
    pages: str,
    models: str,
    settings: FactorisationSettings = FactorisationSettings(),
) -> Outcome:
    """Train a classifier on captured pages with interactions between shops and candidate text and markup features.

    It is evaluated on 20% of the shops, held out entirely, and on 20% of the remaining shops' pages. The per-shop
    effect of each feature is saved with the model as the shop_effects table.
    """
    labelled_df = build_text_training_set(read_pages(spark, pages, *PAGE_COLUMNS)).drop(
        "value_clean"
    )
    # Splitting and balancing scan one or two columns about a dozen times, so stage as Parquet for column pruning.
    df = split_shops_and_pages(
        write_parquet(labelled_df, new_scratch_path(spark, "labelled"))
    )
    train_df = part(df, TRAIN).withColumn(
        "row_id", F.xxhash64("raw_data_id", "cand_ord")
    )
    model = ShopInteractions.fit(train_df, settings)
    test_metrics, unseen_metrics = map_concurrently(
        spark, lambda split: assess_rows(model.score(part(df, split))), (TEST, UNSEEN)
    )
    model_path = _publish_interactions(
        spark, models, model, metrics={TEST: test_metrics, UNSEEN: unseen_metrics}
    )
    return finish_job(
        "Trained shop interactions",
        model.score(df),
        model=model_path,
        test=test_metrics,
        unseen=unseen_metrics,
    )


def add_shops(
    spark: SparkSession,
    model: str,
    pages: str,
    models: str,
    grid: PenaltyGrid = PenaltyGrid(),
) -> Outcome:
    """Extend a saved shop interaction model to shops it was not trained on, without a full retrain.

    Each new shop is fitted on its own confirmed pages, so scores for other shops do not change. 20% of the new shops'
    pages are held out and evaluated before and after the update. 10% of the rest are used to tune the regularisation
    towards the global model, since a shop with only one or two pages is easy to overfit.
    """
    base_path = find_model(spark, model)
    base_model = load_model(spark, base_path)
    if not isinstance(base_model, ShopInteractions):
        raise InputError(
            f"Shops can be added only to a model of shop interactions, and {base_path} is {base_model.kind}."
        )
    labelled_df = build_text_training_set(read_pages(spark, pages, *PAGE_COLUMNS)).drop(
        "value_clean"
    )
    new_shops_df = write_parquet(
        base_model.beyond_machine(labelled_df), new_scratch_path(spark, "labelled")
    )
    df = split_pages(new_shops_df, HOLD_OUT_WITH_VALIDATION)
    updated_model = base_model.with_validated_shops(
        part(df, TRAIN), part(df, VALIDATION), grid
    )
    scored_df = materialize(
        updated_model.score(
            base_model.score(df).withColumnRenamed("proba", "proba_before")
        )
    )

    test_df = part(scored_df, TEST)
    evaluations = map_concurrently(
        spark,
        assess_rows,
        [test_df.withColumn("proba", F.col("proba_before")), test_df],
    )
    metrics = dict(zip(("before", "after"), evaluations, strict=True))
    model_path = _publish_interactions(
        spark, models, updated_model, metrics=metrics, extends=base_path
    )
    report = {
        "added_shops": updated_model.added.count(),
        "penalty": updated_model.params["shop_penalty"],
        **metrics,
    }
    return finish_job("Added shops", scored_df, model=model_path, **report)


def package_classifier(spark: SparkSession, model: str, models: str) -> Outcome:
    """Export a boosted classifier and its feature preprocessing as a pipeline that plain Spark can load."""
    source_path = find_model(spark, model)
    classifier = load_model(spark, source_path)
    if not isinstance(classifier, BoostedClassifier):
        raise InputError(
            f"Only a boosted classifier can be packaged, and the model at {source_path} is {classifier.kind}."
        )
    packaged = PackagedClassifier.of(spark, classifier)
    model_path = ModelStore(spark, models).publish(packaged, packaged_from=source_path)
    stages_df = create_small_df(
        spark,
        [[type(stage).__name__] for stage in packaged.pipeline.stages],
        "stage string",
    )
    return finish_job(
        "Packaged the classifier",
        stages_df,
        model=model_path,
        pipeline=f"{model_path}/state",
    )


def _evaluate_best_model_f1(store: ModelStore, test_df: DataFrame) -> float | None:
    """Return the current best model's F1 on raw training set rows, or None if the model is missing or corrupt."""
    model_path = store.resolve(BEST)
    if model_path is None:
        return None
    try:
        scorer = PageScorer(test_df.sparkSession, model_path)
    except InputError as exc:
        logger.warning(
            "The best model at %s cannot be loaded and will be replaced: %s",
            model_path,
            exc,
        )
        return None
    return assess_rows(scorer.score_rows(spread(test_df, "row_id")))["f1_score"]


def _describe_model_input(model: Model, df: DataFrame) -> dict[str, Any]:
    example_df = (
        df.orderBy("row_id").select(*model.features.columns).limit(EXAMPLE_ROWS)
    )
    return {
        "input_schema": dict(example_df.dtypes),
        "input_example": [row.asDict() for row in example_df.collect()],
    }


def _log_run(
    spark: SparkSession,
    log: str,
    model: Model,
    metrics: dict[str, float],
    pages: int,
    folder: str,
) -> None:
    run_log = training_log.TrainingLog(spark, log)
    metric_values = (
        metrics[name]
        for name in ("accuracy", "f1_score", "top1_accuracy", "top3_accuracy")
    )
    entry = (
        run_log.next_entry_no,
        datetime.now(UTC).replace(microsecond=0),
        model.kind,
        json.dumps(model.params),
        *(round(value, LOGGED_DECIMALS) for value in metric_values),
        pages,
        folder,
    )
    run_log.append(create_small_df(spark, [entry], training_log.SCHEMA))


def train_and_promote(
    spark: SparkSession,
    training_set: str,
    models: str,
    settings: BoostingSettings = BoostingSettings(),
) -> Outcome:
    """Train a boosted classifier, promote it only if its F1 exceeds the current best model's, and log the run."""
    raw_df = split_pages(
        read_training_set(spark, training_set).filter(is_finite("value_clean"))
    )
    df = LAYOUT.derive(raw_df)
    store = ModelStore(spark, models)
    model, incumbent_f1, page_count = run_concurrently(
        spark,
        lambda: BoostedClassifier.fit(
            build_balanced_bundles(part(df, TRAIN)), settings
        ),
        lambda: _evaluate_best_model_f1(store, part(raw_df, TEST)),
        df.select("raw_data_id").distinct().count,
    )
    metrics = evaluate_scores(scored(model, part(df, TEST)), "close")
    promoted = incumbent_f1 is None or incumbent_f1 < metrics["f1_score"]

    version = store.save(
        model, metrics=metrics, **_describe_model_input(model, part(df, TRAIN))
    )
    _log_run(
        spark,
        f"{models}/training_log",
        model,
        metrics,
        page_count,
        store.folder(version),
    )
    store.point(version, LATEST, *([BEST] if promoted else []))
    return finish_job(
        "Trained a challenger",
        scored(model, df),
        model=store.folder(version),
        **metrics,
        raw_data_count=page_count,
        incumbent_f1=incumbent_f1,
        promoted=promoted,
    )
