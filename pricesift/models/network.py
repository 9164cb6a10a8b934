"""Neural network match classifiers with data-parallel training.

Spark ML's multilayer perceptron does not support class weights, shop embeddings or validation loss.

Training scans its input once per epoch, so duplicate rows are first aggregated into weighted examples ("bundles"),
which give the same loss and gradient as the original rows.
"""

import math
from contextlib import closing
from dataclasses import asdict, dataclass, replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.models.base import FeatureSet, Model
from pricesift.models.perceptron import ACTIVATIONS, SOLVERS, Architecture
from pricesift.models.shard_passes import ShardTrainer, Shards, OptimiserState
from pricesift.operators.sampling import LABEL, SEED, TEST, TRAIN, VALIDATION, draw
from pricesift.operators.skew import join_lookup
from pricesift.session import new_scratch_path
from pricesift.sources.tables import write_parquet

# Cap each bundle at this fraction of the training rows (rounded up), so common rows still appear in many mini-batches.
BUNDLE_SHARE = 2**-18
_SPLITS = [TRAIN, VALIDATION, TEST]


@dataclass(frozen=True, order=True)
class NetworkSettings:
    """Network architecture and training hyperparameters. ``alpha`` is the L2 penalty on the layer weights.

    Training stops early after ``patience`` consecutive epochs fail to improve the best loss by more than ``tolerance``.
    After each such epoch, the learning rate is multiplied by ``rate_decay``. Shard models are averaged after every
    ``shard_rows`` rows per shard, regardless of the training set size. A bundle of duplicates counts as one row.
    """

    hidden: tuple[int, ...]
    activation: str = "tanh"
    solver: str = "adam"
    alpha: float = 0.0
    learning_rate: float = 0.003
    batch_size: int = 256
    max_passes: int = 1000
    patience: int = 10
    tolerance: float = 1e-4
    rate_decay: float = 0.5
    shard_rows: int = 20_000
    shop_dimensions: int = 0

    def __post_init__(self) -> None:
        object.__setattr__(self, "hidden", tuple(self.hidden))
        if self.activation not in ACTIVATIONS or self.solver not in SOLVERS:
            raise InputError(
                f"Choose an activation of {sorted(ACTIVATIONS)} and a solver of {sorted(SOLVERS)}."
            )

    def architecture(self, features: FeatureSet, shops: int) -> Architecture:
        """Build the architecture for the given feature set and number of shop embeddings."""
        return Architecture(
            len(features.columns),
            self.hidden,
            self.activation,
            shops,
            self.shop_dimensions,
        )


class EpochLoss(NamedTuple):
    """Class-balanced log losses after one epoch. ``validation_loss`` is None if there are no validation rows."""

    pass_no: int
    train_loss: float
    validation_loss: float | None
    is_best: bool


def _log_scale_features(features: FeatureSet) -> list[Column]:
    """Apply a signed log transform (asinh), since prices and nesting depths span orders of magnitude."""
    return [F.asinh(name) for name in features.columns]


def _balanced_mean(sums: np.ndarray, counts: np.ndarray) -> float | None:
    return (
        float(np.mean(sums[counts > 0] / counts[counts > 0])) if counts.any() else None
    )


def _standardise_features(
    features: FeatureSet, centres: list[float], spreads: list[float], *extra: Column
) -> Column:
    col_stats = zip(_log_scale_features(features), centres, spreads)
    return F.array(*((col - mean) / std for col, mean, std in col_stats), *extra).cast(
        "array<float>"
    )


def _bundle_rows(
    groups: DataFrame, keys: list[str], max_size: int
) -> tuple[DataFrame, int]:
    """Split each group of ``count`` duplicate rows into bundles with a ``size`` and a random shuffle key (``ticket``).

    Returns the bundles and the number of them in the training split.
    """
    groups = groups.withColumn("parts", F.ceil(F.col("count") / max_size))
    bundles = groups.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    ).select(
        *keys,
        F.expr("(count + part) DIV parts").alias("size"),
        F.xxhash64(F.lit(SEED), *keys, "part").alias("ticket"),
    )
    return bundles, groups.filter("cell < 2").agg(F.sum("parts")).first()[0]


@dataclass(frozen=True)
class Examples:
    """Preprocessed network training data, reusable across fits.

    ``bundles`` holds the training and validation examples, and ``fitted`` is the number of training bundles.
    ``counts`` holds the row counts by split and label.
    """

    features: FeatureSet
    bundles: DataFrame
    fitted: int
    counts: np.ndarray
    centres: list[float]
    spreads: list[float]
    shops: int

    @classmethod
    def of(
        cls, df: DataFrame, features: FeatureSet, with_shops: bool = False
    ) -> "Examples":
        """Aggregate duplicate rows into bundles and standardise the features using training split statistics."""
        split_index = (F.array_position(F.lit(_SPLITS), F.col("split")) - 1).cast("int")
        shop_col, shop_count_col = (
            (F.col("shop_index"), F.max("shop_count"))
            if with_shops
            else (F.lit(0), F.lit(1))
        )
        df = df.withColumns({"shop": shop_col, "cell": 2 * split_index + F.col(LABEL)})
        keys = [*features.columns, "shop", "cell"]
        stratum = F.col("cell")
        groups = df.groupBy(*keys).agg(
            F.count("*").alias("count"), shop_count_col.alias("shops")
        )
        groups = write_parquet(groups, new_scratch_path(df.sparkSession, "equal-rows"))

        train_weight = F.when(stratum < 2, F.col("count"))
        counts, sums, sum_squares, shop_count = groups.agg(
            F.array(
                *(
                    F.zeroifnull(F.sum(F.when(stratum == i, F.col("count"))))
                    for i in range(6)
                )
            ),
            F.array(
                *(F.sum(train_weight * col) for col in _log_scale_features(features))
            ),
            F.array(
                *(
                    F.sum(train_weight * col * col)
                    for col in _log_scale_features(features)
                )
            ),
            F.max("shops"),
        ).first()
        if not (num_train_rows := sum(counts[:2])):
            raise InputError("There are no rows to train on.")
        means = [total / num_train_rows for total in sums]
        # Enforce a minimum standard deviation so constant and very rare features are not scaled to extreme values.
        stds = [
            math.sqrt(max(sum_sq / num_train_rows - mean**2, 0.25**2))
            for sum_sq, mean in zip(sum_squares, means)
        ]

        if (max_bundle_size := math.ceil(num_train_rows * BUNDLE_SHARE)) > 1:
            bundles, train_size = _bundle_rows(groups, keys, max_bundle_size)
        else:
            bundles = df.withColumns(
                {"size": F.lit(1), "ticket": draw("row_id", "shard")}
            )
            train_size = num_train_rows
        inputs = _standardise_features(features, means, stds).alias("inputs")
        bundles = bundles.filter(stratum < 4).select(
            inputs, "shop", "cell", "size", "ticket"
        )
        return cls(
            features,
            bundles,
            train_size,
            np.reshape(counts, (3, 2)),
            means,
            stds,
            shop_count,
        )


@dataclass
class Network(Model):
    """A fitted network. Log-scaled features are standardised by mean (``centres``) and std dev (``spreads``)."""

    kind = "network"
    architecture: Architecture
    centres: list[float]
    spreads: list[float]
    weights: np.ndarray

    @property
    def shop_vectors(self) -> np.ndarray:
        """The learned embedding for each ``shop_index``."""
        return self.architecture.unpack(self.weights)[1]

    def _layers(self) -> np.ndarray:
        return self.weights[: self.weights.size - self.shop_vectors.size]

    def _score(self, rows: DataFrame) -> DataFrame:
        """Add ``proba``. Shop embeddings are joined as a lookup table, so tasks only carry the layer weights."""
        embedding_cols = [
            f"_shop_{dimension}"
            for dimension in range(self.architecture.shop_dimensions)
        ]
        if embedding_cols:
            if "shop_index" not in rows.columns:
                raise InputError(
                    "The network needs a feature that its input lacks: shop_index."
                )
            shop_indices = np.arange(len(self.shop_vectors), dtype=np.int32)
            embeddings = pa.table(
                [shop_indices, *self.shop_vectors.T.copy()],
                ["shop_index", *embedding_cols],
            )
            rows = join_lookup(
                rows, rows.sparkSession.createDataFrame(embeddings), ["shop_index"]
            )
        mlp = replace(
            self.architecture,
            inputs=self.architecture.inputs + len(embedding_cols),
            shops=1,
            shop_dimensions=0,
        )
        layer_weights = self._layers().astype(np.float64)

        @F.arrow_udf("double")
        def predict_proba(inputs: pa.Array) -> pa.Array:
            # Rounding error in matrix products varies from row to row. Computing in double and rounding to single
            # precision removes that noise, so identical candidates get identical scores.
            matrix = np.asarray(inputs.flatten()).reshape(-1, mlp.inputs)
            probabilities = mlp.probabilities(
                layer_weights, matrix, np.zeros(len(matrix), int)
            )
            return pa.array(probabilities.astype(np.float32).astype(np.float64))

        inputs = _standardise_features(
            self.features,
            self.centres,
            self.spreads,
            *map(F.zeroifnull, embedding_cols),
        )
        return rows.withColumn("proba", predict_proba(inputs)).drop(*embedding_cols)

    def _save_state(self, spark: SparkSession, folder: str) -> None:
        state = {
            "shops": [self.architecture.shops],
            "centres": [self.centres],
            "spreads": [self.spreads],
            "weights": [self.weights.tobytes()],
        }
        spark.createDataFrame(pa.table(state)).write.parquet(folder)

    @classmethod
    def load_state(
        cls,
        spark: SparkSession,
        folder: str,
        features: FeatureSet,
        params: dict[str, Any],
    ) -> "Network":
        state = spark.read.parquet(folder).first()
        arch = NetworkSettings(**params).architecture(features, state.shops)
        return cls(
            features,
            params,
            arch,
            state.centres,
            state.spreads,
            np.frombuffer(state.weights, np.float32),
        )

    @classmethod
    def fit(
        cls, df: DataFrame, features: FeatureSet, settings: NetworkSettings
    ) -> "Fit":
        """Fit on the ``train`` split with balanced class weights.

        Early stopping monitors the ``validation`` loss, or the training loss if there are no validation rows.
        """
        return cls.fit_examples(
            Examples.of(df, features, settings.shop_dimensions > 0), settings
        )

    @classmethod
    def fit_examples(cls, examples: Examples, settings: NetworkSettings) -> "Fit":
        """Fit on preprocessed examples. See ``fit``."""
        arch = settings.architecture(examples.features, examples.shops)
        weights = arch.initial_weights(np.random.default_rng(SEED))
        network = cls(
            examples.features,
            asdict(settings),
            arch,
            examples.centres,
            examples.spreads,
            weights,
        )
        train_size = examples.fitted
        counts = examples.counts
        shard_count = math.ceil(train_size / settings.shard_rows)
        steps_per_shard = math.ceil(train_size / shard_count / settings.batch_size)

        class_weights = (train_size / 2 / np.maximum(counts[0], 1)).astype(np.float32)
        layer_weights = network._layers()[None]
        embeddings = network.shop_vectors[:, None]
        state = OptimiserState(
            np.pad(layer_weights, ((0, 2), (0, 0))),
            np.pad(embeddings, ((0, 0), (0, 2), (0, 0))),
        )
        trainer_args = (
            settings.solver,
            settings.alpha,
            settings.batch_size,
            class_weights,
            settings.learning_rate,
        )
        trainer = ShardTrainer(network.architecture, *trainer_args, state)
        with closing(Shards(examples.bundles, shard_count, steps_per_shard)) as shards:
            state, _ = shards.run_pass(trainer)

            losses, best_epoch, best_loss, last_improved_epoch = [], 0, math.inf, 0
            while len(losses) < min(
                settings.max_passes, last_improved_epoch + settings.patience
            ):
                # A single job evaluates one epoch and trains the next, which halves the number of scans.
                trainer = replace(
                    trainer,
                    state=state,
                    steps_done=trainer.steps_done + shards.steps_per_pass,
                )
                state, loss_sums = shards.run_pass(trainer)
                train_loss, validation_loss = map(_balanced_mean, loss_sums, counts)
                losses.append((train_loss, validation_loss))
                monitored_loss = (
                    train_loss if validation_loss is None else validation_loss
                )
                if monitored_loss < best_loss - settings.tolerance:
                    last_improved_epoch = len(losses)
                else:
                    trainer = replace(trainer, rate=trainer.rate * settings.rate_decay)
                if monitored_loss < best_loss:
                    best_epoch, best_loss = len(losses), monitored_loss
                    network.weights = np.append(
                        trainer.state.layers[0], trainer.state.vectors[:, 0]
                    )
        curve = [
            EpochLoss(epoch, *epoch_losses, epoch == best_epoch)
            for epoch, epoch_losses in enumerate(losses, 1)
        ]
        return Fit(network, curve, dict(enumerate(counts.sum(axis=0).tolist())))


class Fit(NamedTuple):
    """Training result: the network from the lowest-loss epoch, the learning curve and label counts over all splits."""

    network: Network
    curve: list[EpochLoss]
    label_counts: dict[int, int]
