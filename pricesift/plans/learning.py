"""Queries that train, tune and compare models. Each starts with an empty model store."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.jobs import datasets, search, training
from pricesift.jobs.outcome import Outcome
from pricesift.models.grids import ModelFamilyGrids, NetworkGrid, TreeGrid
from pricesift.models.trees import BoostingSettings
from pricesift.operators.sampling import LABEL, TRAIN, VALIDATION
from pricesift.operators.tuning_logs import METRICS
from pricesift.plans.inputs import table_path
from pricesift.session import run_concurrently, create_small_df, new_scratch_path

QUICK_GRID = TreeGrid(
    feature_share=[1.0],
    learning_rate=[0.01, 0.1],
    max_depth=[5, 7],
    trees=[100],
    row_share=[0.6],
)
RATE_GRID = TreeGrid(
    feature_share=[0.6],
    learning_rate=[0.001, 0.1],
    max_depth=[3],
    trees=[100],
    row_share=[0.6],
)
SOLVER_GRID = NetworkGrid(
    hidden=[(64,), (128, 64)], activation=["tanh"], alpha=[0.001], learning_rate=[0.001]
)
LIVE_GRID = replace(RATE_GRID, learning_rate=[0.001, 0.01, 0.1])
FAMILY_GRIDS = ModelFamilyGrids(
    boosted_trees=replace(RATE_GRID, learning_rate=[0.001]),
    network=NetworkGrid(
        [(32,)],
        ["relu"],
        ["adam"],
        alpha=[0.0001],
        learning_rate=[0.001, 0.01],
        max_passes=[5000],
    ),
)

_SCORED_COLUMNS = ("row_id", "raw_data_id", LABEL, "split", "proba")


def _training_and_model_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "training_rows"), new_scratch_path(spark, "models")


def train_price_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the tree regressor, and return each row's confirmed and predicted price."""
    return training.train_regressor(
        spark, *_training_and_model_paths(spark, data_dir)
    ).rows


def evaluate_saved_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regressor on the training set and return predictions and overall metrics for the exported candidates."""
    exports_path = table_path(data_dir, "export_lines")
    model_path, dataset_dir = run_concurrently(
        spark,
        lambda: training.train_regressor(
            spark, *_training_and_model_paths(spark, data_dir)
        ).report["model"],
        lambda: datasets.build_regression_dataset(
            spark, exports_path, new_scratch_path(spark, "dataset")
        ).report["folder"],
    )
    predictions_df, report = training.evaluate_regressor(
        spark,
        model_path,
        f"{dataset_dir}/parquet",
        new_scratch_path(spark, "evaluation"),
    )
    metric_cols = (
        F.lit(report[name]).cast("double").alias(name) for name in ("rmse", "mae", "r2")
    )
    return predictions_df.select(
        "export_id", "line_no", "cand_ord", "target", "predicted", *metric_cols
    )


def train_basic_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a neural network on the four basic features and return each row's match probability."""
    return training.train_basic_network(
        spark, *_training_and_model_paths(spark, data_dir)
    ).rows.select(*_SCORED_COLUMNS)


def train_extended_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a deeper neural network on the twelve extended features and return each row's match probability."""
    return training.train_extended_network(
        spark, *_training_and_model_paths(spark, data_dir)
    ).rows.select(*_SCORED_COLUMNS)


def train_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted-tree classifier used for inference and return each row's match probability."""
    return training.train_boosted_classifier(
        spark, *_training_and_model_paths(spark, data_dir)
    ).rows.select(*_SCORED_COLUMNS)


def choose_tree_count(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = training.MAX_TREES_SETTINGS,
    patience: int = 5,
) -> DataFrame:
    """Return train and validation loss per boosting round until early stopping, flagging the saved tree count."""
    report = training.choose_tree_count(
        spark, *_training_and_model_paths(spark, data_dir), settings, patience
    ).report
    return create_small_df(
        spark,
        [
            (num_trees, report["validation_pages"], *metrics)
            for num_trees, *metrics in report["curve"]
        ],
        "trees int, validation_pages bigint, train_loss double, validation_loss double, is_best boolean",
    )


def train_shop_interaction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the shop interaction model and return candidate match probabilities for pages with a user price."""
    scored_df = training.train_shop_interactions(
        spark, table_path(data_dir, "raw_data"), new_scratch_path(spark, "models")
    ).rows
    return scored_df.select(
        "raw_data_id", "cand_ord", LABEL, "domain", "split", "proba"
    )


def add_new_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidates from unseen shops before and after adding those shops to the interaction model."""
    pages_path = table_path(data_dir, "raw_data")
    models_dir = new_scratch_path(spark, "models")
    model_path = training.train_shop_interactions(spark, pages_path, models_dir).report[
        "model"
    ]
    scored_df = training.add_shops(spark, model_path, pages_path, models_dir).rows
    return scored_df.select(
        "raw_data_id", "cand_ord", LABEL, "domain", "split", "proba_before", "proba"
    )


def _train_shop_network(spark: SparkSession, data_dir: str) -> Outcome:
    training_path, models_dir = _training_and_model_paths(spark, data_dir)
    return training.train_shop_network(
        spark, training_path, table_path(data_dir, "shops"), models_dir
    )


def train_shop_embedding_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the shop embedding network and return match probabilities, reporting validation rows as train."""
    scored_df = _train_shop_network(spark, data_dir).rows.replace(
        VALIDATION, TRAIN, "split"
    )
    return scored_df.select(
        "row_id", "raw_data_id", "shop_index", LABEL, "split", "proba"
    )


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop embedding network's train and validation loss per epoch until early stopping."""
    loss_curve = _train_shop_network(spark, data_dir).report["curve"]
    return create_small_df(
        spark,
        loss_curve,
        "pass_no int, train_loss double, validation_loss double, is_best boolean",
    )


def tune_boosted_trees(
    spark: SparkSession, data_dir: str, grid: TreeGrid = QUICK_GRID
) -> DataFrame:
    """Run a boosted-tree grid search and return holdout metrics per trial, flagging the best."""
    return search.tune_boosted_trees(
        spark, *_training_and_model_paths(spark, data_dir), grid
    ).rows


def tune_networks(
    spark: SparkSession, data_dir: str, grid: NetworkGrid = SOLVER_GRID
) -> DataFrame:
    """Run a neural network grid search and return holdout metrics per trial, flagging the best."""
    return search.tune_networks(
        spark, *_training_and_model_paths(spark, data_dir), grid
    ).rows


def search_with_live_log(
    spark: SparkSession, data_dir: str, grid: TreeGrid = LIVE_GRID
) -> DataFrame:
    """Run a grid search while tailing its log, and return the metrics and running best stored for each step."""
    training_path, output_dir = _training_and_model_paths(spark, data_dir)
    steps_df = search.tune_and_follow(
        spark, training_path, f"{output_dir}/logs", output_dir, grid
    ).rows
    learning_rate = (
        F.regexp_extract("params", r"'learning_rate': ([^,}]+)", 1)
        .cast("double")
        .alias("learning_rate")
    )
    return steps_df.select(
        "current_step",
        "total_steps",
        "percent_done",
        learning_rate,
        *METRICS,
        "best_top3",
    )


def train_from_raw_pages(
    spark: SparkSession, data_dir: str, grid: TreeGrid = QUICK_GRID
) -> DataFrame:
    """Build a training set from the captured pages, run a grid search on it and score it with the best model."""
    input_paths = table_path(data_dir, "raw_data"), table_path(data_dir, "shops")
    scored_df = search.train_from_pages(
        spark, *input_paths, new_scratch_path(spark, "training"), grid
    ).rows
    return scored_df.select(
        "raw_data_id", "cand_ord", "value_clean", LABEL, "split", "proba"
    )


def cross_validated_search(
    spark: SparkSession, data_dir: str, grid: TreeGrid = RATE_GRID
) -> DataFrame:
    """Run 3-fold cross-validation and return F1 per learning rate and fold, flagging the rate used to refit."""
    trials_df = search.cross_validate(
        spark, *_training_and_model_paths(spark, data_dir), grid
    ).rows
    return trials_df.select(
        "learning_rate", "fold", "fold_rows", "f1_score", "mean_f1", "is_best"
    )


def cross_validate_page_ranking(
    spark: SparkSession, data_dir: str, grid: TreeGrid = RATE_GRID
) -> DataFrame:
    """Return out-of-fold scores and top-3 accuracy for each learning rate, with folds grouped by page."""
    return search.cross_validate_pages(
        spark, *_training_and_model_paths(spark, data_dir), grid
    ).rows.drop("params")


def cross_validate_model_families(
    spark: SparkSession, data_dir: str, grids: ModelFamilyGrids = FAMILY_GRIDS
) -> DataFrame:
    """Return F1 for networks and boosted trees on the same three folds, flagging each family's refit learning rate."""
    return search.cross_validate_families(
        spark, *_training_and_model_paths(spark, data_dir), grids
    ).rows.drop("params")


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boosted trees, a neural network and a random forest by top-3 accuracy on the same holdout pages."""
    return search.compare_families(
        spark, *_training_and_model_paths(spark, data_dir)
    ).rows


def train_and_promote_model(
    spark: SparkSession, data_dir: str, grid: TreeGrid = RATE_GRID
) -> DataFrame:
    """Train once per ``grid`` point using a shared model store, and return each run's metrics and promotion status."""
    paths = _training_and_model_paths(spark, data_dir)
    report_keys = (
        "accuracy",
        "f1_score",
        "top1_accuracy",
        "top3_accuracy",
        "raw_data_count",
        "incumbent_f1",
        "promoted",
    )

    def run_training(run_no: int, settings: BoostingSettings) -> tuple:
        report = training.train_and_promote(spark, *paths, settings).report
        return run_no, settings.learning_rate, *map(report.get, report_keys)

    return create_small_df(
        spark,
        [
            run_training(run_no, settings)
            for run_no, settings in enumerate(grid.points(), 1)
        ],
        "run_no int, learning_rate double, accuracy double, f1_score double, top1_acc double, top3_acc double,"
        " raw_data_count bigint, incumbent_f1 double, promoted boolean",
    )
