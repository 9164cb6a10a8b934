"""Hyperparameter tuning and model selection jobs that train several models concurrently and keep the best.

Fitting a tree model runs a long sequence of small Spark jobs, so the cluster has capacity for many concurrent fits.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, astuple, fields
from functools import reduce
from itertools import product
from operator import attrgetter
from statistics import fmean
from threading import Event, Lock
from typing import Any, NamedTuple

from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.jobs.datasets import build_training_set
from pricesift.jobs.logs import follow_search_logs
from pricesift.jobs.outcome import Outcome, finish_job, logger
from pricesift.jobs.training import load_train_test_split, scored
from pricesift.models.assessment import evaluate_scores, assess_rows
from pricesift.models.base import LAYOUT, Model
from pricesift.models.grids import ModelFamilyGrids, NetworkGrid, TreeGrid
from pricesift.models.network import Network, NetworkSettings
from pricesift.models.store import BEST, LATEST, ModelStore, load_model
from pricesift.models.trees import (
    BoostedClassifier,
    BoostingSettings,
    ForestClassifier,
    build_balanced_bundles,
)
from pricesift.models.validation import BalancedClassifier, TopKAccuracy
from pricesift.operators import sampling
from pricesift.operators.sampling import TEST, TRAIN, VALIDATION, part
from pricesift.operators.skew import join_lookup
from pricesift.session import (
    CONCURRENT_JOBS,
    map_concurrently,
    materialize,
    run_concurrently,
    create_small_df,
    spread,
    new_scratch_path,
)
from pricesift.sources.ledger import Ledger, resolve_current_version
from pricesift.sources.search_log import SearchLog
from pricesift.sources.tables import read_table, write_parquet
from pricesift.sources.training_sets import fingerprint, read_training_set

_RESULT_COLUMNS = ("test_pages", "top3_accuracy", "accuracy", "f1_score")
_RESULT_SCHEMA = (
    "test_pages bigint, top3_accuracy double, accuracy double, f1_score double"
)
_SETTINGS_SCHEMA = {
    TreeGrid: "feature_share double, learning_rate double, max_depth int, trees int, row_share double",
    NetworkGrid: (
        "hidden array<int>, activation string, solver string, alpha double, learning_rate double, max_passes int"
    ),
}
_FOLD_SCHEMA = (
    "fold int, fold_rows bigint, f1_score double, mean_f1 double, is_best boolean"
)


def _evaluate_grid(
    df: DataFrame,
    eval_split: str,
    grid: TreeGrid | NetworkGrid,
    models: str,
    origin: dict[str, str],
) -> Iterator[dict[str, Any]]:
    """Yield each grid point's metrics and model version in order, reusing trials completed on the same data."""
    spark = df.sparkSession
    store = ModelStore(spark, models)
    search_path = f"{models}/searches/{origin['fingerprint']}-{eval_split}"
    ledger = Ledger(spark, search_path)
    commit_lock = Lock()
    pending = [
        settings for settings in grid.points() if repr(settings) not in ledger.state
    ]
    fit = grid.fitter(df) if pending else None

    def run_trial(settings: Any) -> dict[str, Any]:
        if settings in pending:
            model = fit(settings)
            metrics = evaluate_scores(scored(model, part(df, eval_split)), "exact")
            version = store.save(model, metrics=metrics, training_set=origin)
            with commit_lock:
                ledger.commit(**{repr(settings): metrics | {"version": version}})
            logger.info(
                "Finished %s with a top-3 accuracy of %s",
                settings,
                metrics["top3_accuracy"],
            )
        return ledger.state[repr(settings)]

    return map_concurrently(spark, run_trial, grid.points())


def _run_grid_search(
    spark: SparkSession,
    training_set: str,
    models: str,
    grid: TreeGrid | NetworkGrid,
    validate: bool,
    logs: str | None,
) -> Outcome:
    """Search ``grid`` and return each point's settings and metrics, appending to the log as trials complete."""
    source_df = read_training_set(spark, training_set)
    split_ratios = sampling.HOLD_OUT_WITH_VALIDATION if validate else sampling.HOLD_OUT
    df, data_fingerprint = run_concurrently(
        spark,
        lambda: sampling.split_pages(LAYOUT.derive(source_df), split_ratios),
        lambda: fingerprint(source_df),
    )
    origin = {
        "location": resolve_current_version(spark, training_set),
        "fingerprint": data_fingerprint,
    }
    log = SearchLog(
        spark, logs or f"{models}/tuning_logs", grid.model_name, len(grid.points())
    )
    results = {}
    trials = _evaluate_grid(df, VALIDATION if validate else TEST, grid, models, origin)
    for settings, metrics in zip(grid.points(), trials, strict=True):
        results[settings] = metrics
        log.add_result(grid.logged_as(settings), metrics)
    best = max(results, key=lambda settings: results[settings]["top3_accuracy"])
    log.close(grid.logged_as(best), results[best])
    store = ModelStore(spark, models)
    store.point(results[best]["version"], LATEST, BEST)

    get_params = attrgetter(*(field.name for field in fields(grid)))
    rows = [
        (*get_params(point), *map(metrics.get, _RESULT_COLUMNS), point == best)
        for point, metrics in results.items()
    ]
    return finish_job(
        "Searched the grid",
        create_small_df(
            spark,
            rows,
            f"{_SETTINGS_SCHEMA[type(grid)]}, {_RESULT_SCHEMA}, is_best boolean",
        ),
        model=store.resolve(BEST),
        params=asdict(best),
        top3_accuracy=results[best]["top3_accuracy"],
        training_set=origin,
        log=log.location,
    )


def tune_boosted_trees(
    spark: SparkSession,
    training_set: str,
    models: str,
    grid: TreeGrid = TreeGrid(),
    validate: bool = False,
    logs: str | None = None,
) -> Outcome:
    """Grid-search boosted-tree hyperparameters by top-3 accuracy on held-out pages and save the best model.

    With validate, the best model is selected on 10% of the training pages, so the test pages stay unseen.
    A restart on the same training set reuses completed trials. While the search runs, progress and results are written
    to a new file in the logs directory, which is next to the models by default.
    """
    return _run_grid_search(spark, training_set, models, grid, validate, logs)


def tune_networks(
    spark: SparkSession,
    training_set: str,
    models: str,
    grid: NetworkGrid = NetworkGrid(),
    validate: bool = False,
    logs: str | None = None,
) -> Outcome:
    """Grid-search neural network hyperparameters as for boosted trees, and write the log used by log analysis."""
    return _run_grid_search(spark, training_set, models, grid, validate, logs)


def tune_and_follow(
    spark: SparkSession,
    training_set: str,
    logs: str,
    output: str,
    grid: TreeGrid = TreeGrid(),
    every_seconds: int = 5,
) -> Outcome:
    """Run a boosted-tree grid search while ingesting its log into progress and result tables."""
    search_done = Event()

    def run_search() -> Outcome:
        try:
            return tune_boosted_trees(
                spark, training_set, f"{output}/models", grid, logs=logs
            )
        finally:
            search_done.set()

    def poll_logs() -> Outcome:
        while not search_done.wait(every_seconds):
            follow_search_logs(spark, logs, f"{output}/followed")
        return follow_search_logs(spark, logs, f"{output}/followed")

    search_result, log_result = run_concurrently(spark, run_search, poll_logs)
    steps_df = log_result.rows.filter(
        F.col("log") == search_result.report["log"].rpartition("/")[2]
    )
    return finish_job(
        "Searched and followed",
        steps_df,
        **search_result.report,
        followed=log_result.report["folder"],
    )


def train_from_pages(
    spark: SparkSession,
    pages: str,
    shops: str,
    output: str,
    grid: TreeGrid = TreeGrid(),
) -> Outcome:
    """Train end to end: build the training set from captured pages, run a grid search and save the best model.

    A run interrupted after building its training set resumes with that set. After a completed run, it is rebuilt.
    """
    ledger = Ledger(spark, f"{output}/progress")
    source_versions = [
        resolve_current_version(spark, pages),
        resolve_current_version(spark, shops),
    ]
    if ledger.state.get("unfinished") != source_versions:
        build_info = build_training_set(spark, pages, shops, f"{output}/training_set")
        ledger.commit(unfinished=source_versions, built=build_info.report)
    build_info = ledger.state["built"]

    tuning_report = tune_boosted_trees(
        spark, build_info["folder"], f"{output}/models", grid
    ).report
    ledger.commit(unfinished=None)
    # Only the search needs row ids, so avoid sorting and numbering the training set again.
    features_df = LAYOUT.derive(read_table(spark, build_info["folder"]))
    model, df = run_concurrently(
        spark,
        lambda: load_model(spark, tuning_report["model"]),
        lambda: sampling.split_pages(features_df),
    )
    counts = {name: build_info[name] for name in ("pages_read", "rows_written")}
    return finish_job(
        "Trained from pages",
        model.score(spread(df, "raw_data_id")),
        **counts,
        **tuning_report,
    )


class _CrossValidationResult(NamedTuple):
    """The settings and ``_FOLD_SCHEMA`` values of each trial, and a report on the best model."""

    trials: list[tuple[Any, tuple]]
    report: dict[str, Any]


def _cross_validate(
    df: DataFrame, folds: int, grid: TreeGrid | NetworkGrid, models: str
) -> _CrossValidationResult:
    spark, points = df.sparkSession, grid.points()
    # No row has this fold index, so holding it out trains on all rows, as the refit requires.
    refit_fold = folds
    split_exprs = [
        F.when(F.col("fold") == test_fold, TEST).otherwise(TRAIN)
        for test_fold in range(folds + 1)
    ]
    split_dfs = [df.withColumn("split", split_expr) for split_expr in split_exprs]
    fitters = list(map_concurrently(spark, grid.fitter, split_dfs))

    def run_trial(trial: tuple[Any, int]) -> dict[str, float] | Model:
        settings, test_fold = trial
        model = fitters[test_fold](settings)
        return (
            model
            if test_fold == refit_fold
            else assess_rows(scored(model, part(split_dfs[test_fold], TEST)))
        )

    # If all refits can run concurrently with the trials, start them now to avoid waiting for the final refit.
    refit_eagerly = len(points) * (folds + 1) <= CONCURRENT_JOBS
    trials = list(product(points, range(folds + 1 if refit_eagerly else folds)))
    results = dict(zip(trials, map_concurrently(spark, run_trial, trials), strict=True))
    mean_f1 = {
        point: fmean(results[point, fold]["f1_score"] for fold in range(folds))
        for point in points
    }
    best = max(mean_f1, key=mean_f1.get)
    best_model = (
        results[best, refit_fold] if refit_eagerly else run_trial((best, refit_fold))
    )

    fold_results = [
        (
            point,
            (
                fold,
                metrics["test_rows"],
                metrics["f1_score"],
                mean_f1[point],
                point == best,
            ),
        )
        for (point, fold), metrics in results.items()
        if fold != refit_fold
    ]
    model_path = ModelStore(spark, models).publish(
        best_model, metrics={"mean_f1": mean_f1[best]}
    )
    return _CrossValidationResult(
        fold_results,
        {"model": model_path, "params": asdict(best), "mean_f1": mean_f1[best]},
    )


def _read_with_folds(spark: SparkSession, training_set: str, folds: int) -> DataFrame:
    return sampling.assign_folds(
        LAYOUT.derive(read_training_set(spark, training_set)), folds
    )


def cross_validate(
    spark: SparkSession,
    training_set: str,
    models: str,
    grid: TreeGrid = TreeGrid(),
    folds: int = 3,
) -> Outcome:
    """Select boosted-tree hyperparameters by mean F1 over stratified folds and refit the best model on all rows."""
    trials, report = _cross_validate(
        _read_with_folds(spark, training_set, folds), folds, grid, models
    )
    rows = [(*astuple(settings), *fold_metrics) for settings, fold_metrics in trials]
    schema = f"{_SETTINGS_SCHEMA[TreeGrid]}, {_FOLD_SCHEMA}"
    return finish_job(
        "Cross-validated the grid", create_small_df(spark, rows, schema), **report
    )


def cross_validate_families(
    spark: SparkSession,
    training_set: str,
    models: str,
    grids: ModelFamilyGrids = ModelFamilyGrids(),
    folds: int = 3,
) -> Outcome:
    """Cross-validate each model family's grid on the same folds, then refit and save the best model per family."""
    df = _read_with_folds(spark, training_set, folds)
    family_grids = grids.by_family()

    def tune_family(family: str) -> _CrossValidationResult:
        return _cross_validate(df, folds, family_grids[family], f"{models}/{family}")

    results = dict(
        zip(
            family_grids,
            map_concurrently(spark, tune_family, family_grids),
            strict=True,
        )
    )
    rows = [
        (family, json.dumps(asdict(settings)), settings.learning_rate, *fold_metrics)
        for family, cv in results.items()
        for settings, fold_metrics in cv.trials
    ]
    trials_df = create_small_df(
        spark,
        rows,
        f"family string, params string, learning_rate double, {_FOLD_SCHEMA}",
    )
    return finish_job(
        "Cross-validated the families",
        trials_df,
        **{family: cv.report for family, cv in results.items()},
    )


def cross_validate_pages(
    spark: SparkSession,
    training_set: str,
    models: str,
    grid: TreeGrid = TreeGrid(),
    folds: int = 3,
) -> Outcome:
    """Select hyperparameters by mean top-3 accuracy over page-grouped folds and refit the best model on all rows.

    The result has one out-of-fold score per row and grid point, from a model that was not trained on the row's page.
    """
    df = sampling.assign_page_folds(
        LAYOUT.derive(read_training_set(spark, training_set)), folds
    )
    if folds < 2 or df.filter(F.col("fold") == folds - 1).isEmpty():
        raise InputError(
            "Cross-validation needs at least two folds, and a page for each."
        )
    ranking_cols = ["row_id", "raw_data_id", "fold", "value_clean", "price_user"]
    df = spread(df.select(*ranking_cols, sampling.LABEL, *LAYOUT.columns), "row_id")
    estimator = BalancedClassifier(grid)
    evaluator = TopKAccuracy()
    points = grid.points()
    cv_model = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=estimator.param_maps(),
        evaluator=evaluator,
        numFolds=folds,
        foldCol="fold",
        parallelism=CONCURRENT_JOBS,
        collectSubModels=True,
    ).fit(df)
    best_model = cv_model.bestModel.model
    mean_top3 = [float(mean) for mean in cv_model.avgMetrics]
    model_path = ModelStore(spark, models).publish(
        best_model, metrics={"mean_top3": max(mean_top3)}
    )

    def score_out_of_fold(index: int) -> DataFrame:
        fold_dfs = (
            sub_models[index].transform(df.filter(f"fold = {fold}"))
            for fold, sub_models in enumerate(cv_model.subModels)
        )
        scores_df = materialize(
            reduce(DataFrame.union, fold_dfs).select(*ranking_cols, "proba")
        )
        fold_accuracies = [
            accuracy
            for _, accuracy in sorted(evaluator.by_group(scores_df, "fold").collect())
        ]
        return scores_df.select(
            F.lit(json.dumps(asdict(points[index]))).alias("params"),
            F.lit(float(points[index].learning_rate)).alias("learning_rate"),
            *("row_id", "raw_data_id", "fold", "proba"),
            F.get(F.lit(fold_accuracies), "fold").alias("fold_top3"),
            F.lit(mean_top3[index]).alias("mean_top3"),
            F.lit(index == mean_top3.index(max(mean_top3))).alias("is_best"),
        )

    scores_df = reduce(
        DataFrame.union, map_concurrently(spark, score_out_of_fold, range(len(points)))
    )
    return finish_job(
        "Cross-validated by page",
        scores_df,
        model=model_path,
        params=best_model.params,
        mean_top3=max(mean_top3),
    )


def compare_families(
    spark: SparkSession,
    training_set: str,
    models: str,
    boosting: BoostingSettings = BoostingSettings(),
    network: NetworkSettings = NetworkSettings(hidden=(128, 64)),
    forest_trees: int = 500,
    forest_depth: int = 7,
) -> Outcome:
    """Train boosted trees, a neural network and a random forest on the same split, and rank them by top-3 accuracy.

    Test rows with identical features get identical scores, so each model scores only the distinct feature vectors.
    """
    df = load_train_test_split(spark, training_set, LAYOUT)
    test_df = part(df, TEST)
    train_bundles, layouts_df = run_concurrently(
        spark,
        lambda: build_balanced_bundles(part(df, TRAIN)),
        lambda: write_parquet(
            test_df.select(*LAYOUT.columns).distinct(),
            new_scratch_path(spark, "layouts"),
        ),
    )
    fitters = {
        BoostedClassifier.kind: lambda: BoostedClassifier.fit(train_bundles, boosting),
        Network.kind: lambda: Network.fit(df, LAYOUT, network).network,
        ForestClassifier.kind: lambda: ForestClassifier.fit(
            train_bundles, forest_trees, forest_depth
        ),
    }

    def run_trial(family: str) -> dict[str, Any]:
        model = fitters[family]()
        scores_df = write_parquet(
            model.score(spread(layouts_df, *LAYOUT.columns)),
            new_scratch_path(spark, "layout-scores"),
        )
        metrics = evaluate_scores(
            join_lookup(test_df, scores_df, LAYOUT.columns), "exact"
        )
        return metrics | {
            "model": ModelStore(spark, f"{models}/{family}").publish(
                model, metrics=metrics
            )
        }

    results = dict(
        zip(fitters, map_concurrently(spark, run_trial, fitters), strict=True)
    )
    ranking = sorted(
        results, key=lambda family: (-results[family]["top3_accuracy"], family)
    )
    rows = [
        (family, rank, *map(results[family].get, _RESULT_COLUMNS))
        for rank, family in enumerate(ranking, 1)
    ]
    return finish_job(
        "Compared families",
        create_small_df(spark, rows, f"family string, place int, {_RESULT_SCHEMA}"),
        **results,
    )
