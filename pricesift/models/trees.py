"""Spark ML tree ensembles trained on pre-aggregated rows.

Spark scans its input once per tree level, hundreds of times per model. Rows with identical features are therefore first
aggregated into weighted rows called bundles, so the full training set is scanned only once. Features keep their exact
values, and Spark chooses its split thresholds from them.
"""

from abc import abstractmethod
from dataclasses import asdict, dataclass
from typing import Any, ClassVar

from pyspark import SparkContext
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.models.base import LAYOUT, PRICE, FeatureSet, Model
from pricesift.operators.sampling import LABEL, SEED
from pricesift.session import materialize, compute_num_partitions

MAX_BINS = 256
# Maximum fraction of the total weight per bundle. Trees sample bundles rather than rows, so groups of identical rows are
# split to meet this limit, down to one bundle per row. Can be overridden per session; 0 samples individual rows.
BUNDLE_SHARE = 2**-14
BUNDLE_SHARE_SETTING = "spark.pricesift.trees.bundleShare"
BUNDLES_PER_TASK = (4_000, 200_000)


@dataclass(frozen=True, order=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. Instances sort in field order, which searches use to break ties."""

    feature_share: float = 1.0
    learning_rate: float = 0.1
    max_depth: int = 5
    trees: int = 100
    row_share: float = 0.6

    def spark_params(self) -> dict[str, Any]:
        """Return the settings as Spark ML params. Spark resamples the feature subset at each node."""
        return {
            "featureSubsetStrategy": (
                "all" if self.feature_share >= 1 else str(self.feature_share)
            ),
            "stepSize": self.learning_rate,
            "maxDepth": self.max_depth,
            "maxIter": self.trees,
            "subsamplingRate": self.row_share,
        }


def _assemble_feature_vector(features: FeatureSet) -> Column:
    return array_to_vector(F.array(*features.columns).cast("array<double>")).alias(
        "features"
    )


def _bundle_rows(
    grouped_df: DataFrame, features: FeatureSet, weight: Column
) -> DataFrame:
    """Split groups of ``count`` identical rows into bundles, sorted so that Spark's sampling is reproducible."""
    num_groups, num_rows, total_weight = grouped_df.agg(
        F.count("*"), F.sum("count"), F.round(F.sum(weight), 3)
    ).first()
    if not num_rows:
        raise InputError("There are no rows to train on.")
    max_fraction = float(
        grouped_df.sparkSession.conf.get(BUNDLE_SHARE_SETTING, str(BUNDLE_SHARE))
    )
    num_parts = (
        F.least(F.ceil(weight / (total_weight * max_fraction)), "count")
        if max_fraction > 0
        else F.col("count")
    )
    bundles_df = grouped_df.select(
        "*",
        (weight / num_parts).alias("weight"),
        F.explode(F.sequence(F.lit(1), num_parts)).alias("part"),
    )
    max_bundles = (
        min(num_rows, num_groups + int(1 / max_fraction))
        if max_fraction > 0
        else num_rows
    )
    partition_keys = [*features.columns, "part"]
    num_partitions = compute_num_partitions(max_bundles, BUNDLES_PER_TASK)
    sorted_df = bundles_df.repartition(
        num_partitions, *partition_keys
    ).sortWithinPartitions(*partition_keys, "label")
    return materialize(
        sorted_df.select(_assemble_feature_vector(features), "label", "weight")
    )


def build_balanced_bundles(df: DataFrame, features: FeatureSet = LAYOUT) -> DataFrame:
    """Aggregate labelled rows into classifier training bundles, giving both classes the same total weight."""
    grouped_df = materialize(
        df.groupBy(*features.columns, F.col(LABEL).alias("label")).count()
    )
    is_positive = F.col("label") == 1
    total_count, positive_count = grouped_df.agg(
        F.sum("count"), F.sum(F.when(is_positive, F.col("count")))
    ).first()
    class_count = F.when(is_positive, F.lit(positive_count)).otherwise(
        F.lit(total_count) - (positive_count or 0)
    )
    return _bundle_rows(
        grouped_df, features, F.col("count") / class_count * F.lit(total_count) / 2
    )


def _fit(
    estimator: type[Estimator], bundles_df: DataFrame, **params: Any
) -> Transformer:
    return estimator(weightCol="weight", maxBins=MAX_BINS, seed=SEED, **params).fit(
        bundles_df
    )


@dataclass
class _TreeEnsemble(Model):
    spark_type: ClassVar[type[Transformer]]
    ensemble: Transformer

    @abstractmethod
    def _output(self) -> Column: ...

    def _score(self, df: DataFrame) -> DataFrame:
        scored_df = self.ensemble.transform(
            df.select("*", _assemble_feature_vector(self.features))
        )
        return scored_df.select(*df.columns, self._output())

    def _save_state(self, spark: SparkSession, path: str) -> None:
        self.ensemble.write().session(spark).save(path)

    @classmethod
    def load_state(
        cls,
        spark: SparkSession,
        path: str,
        features: FeatureSet,
        params: dict[str, Any],
    ) -> Model:
        return cls(features, params, cls.spark_type.read().session(spark).load(path))


class BoostedClassifier(_TreeEnsemble):
    """Gradient-boosted trees that predict the probability that a candidate is the user's price."""

    kind = "boosted_trees"
    spark_type = GBTClassificationModel

    @classmethod
    def fit(
        cls,
        bundles_df: DataFrame,
        settings: BoostingSettings,
        features: FeatureSet = LAYOUT,
    ) -> "BoostedClassifier":
        """Fit the classifier on the output of ``build_balanced_bundles``, which can be reused across fits."""
        return cls(
            features,
            asdict(settings),
            _fit(GBTClassifier, bundles_df, **settings.spark_params()),
        )

    @classmethod
    def fit_while_improving(
        cls, bundles_df: DataFrame, validation_df: DataFrame, settings: BoostingSettings
    ) -> "BoostedClassifier":
        """Fit with Spark's early stopping, keeping the trees before the first one that increases the validation loss."""
        combined_df = bundles_df.withColumn("held_out", F.lit(False)).union(
            validation_df.withColumn("held_out", F.lit(True))
        )
        early_stopping_params = {
            "validationIndicatorCol": "held_out",
            "validationTol": 0.0,
        }
        ensemble = _fit(
            GBTClassifier,
            combined_df,
            **early_stopping_params,
            **settings.spark_params(),
        )
        return cls(LAYOUT, asdict(settings) | {"trees": ensemble.getNumTrees}, ensemble)

    def loss_by_tree(self, bundles_df: DataFrame) -> list[float]:
        """Compute the weighted log loss after each tree in one pass. Spark reports twice the log loss, so halve it."""
        return [loss / 2 for loss in self.ensemble.evaluateEachIteration(bundles_df)]

    def first_trees(self, num_trees: int) -> "BoostedClassifier":
        """Return a copy of this classifier truncated to its first ``num_trees`` trees."""
        java_model = self.ensemble._java_obj
        gateway = SparkContext._gateway
        ml = gateway.jvm.org.apache.spark.ml
        trees = gateway.new_array(ml.regression.DecisionTreeRegressionModel, num_trees)
        gateway.jvm.java.lang.System.arraycopy(
            java_model.trees(), 0, trees, 0, num_trees
        )
        # This public JVM constructor is not exposed in PySpark.
        truncated_model = ml.classification.GBTClassificationModel(
            java_model.uid(), trees, java_model.treeWeights()[:num_trees]
        )
        return BoostedClassifier(
            self.features,
            self.params | {"trees": num_trees},
            GBTClassificationModel(truncated_model),
        )

    def _output(self) -> Column:
        return vector_to_array(F.col("probability"))[1].alias("proba")


class ForestClassifier(_TreeEnsemble):
    """A random forest that predicts the probability that a candidate is the user's price.

    Uses regression trees on the 0/1 label, which pick the same splits as Gini impurity and also handle single-class data.
    """

    kind = "random_forest"
    spark_type = RandomForestRegressionModel

    @classmethod
    def fit(
        cls,
        bundles_df: DataFrame,
        num_trees: int,
        max_depth: int,
        features: FeatureSet = LAYOUT,
    ) -> "ForestClassifier":
        """Fit the forest on the output of ``build_balanced_bundles``."""
        forest = _fit(
            RandomForestRegressor,
            bundles_df,
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="sqrt",
        )
        return cls(features, {"trees": num_trees, "max_depth": max_depth}, forest)

    def _output(self) -> Column:
        return F.col("prediction").alias("proba")


class BoostedRegressor(_TreeEnsemble):
    """Gradient-boosted trees that predict the user's price directly."""

    kind = "price_regressor"
    spark_type = GBTRegressionModel

    @classmethod
    def fit(
        cls, df: DataFrame, settings: BoostingSettings, features: FeatureSet = PRICE
    ) -> "BoostedRegressor":
        """Fit on the mean ``target`` per feature vector, weighted by row count, which is equivalent under squared error."""
        means_df = df.groupBy(*features.columns).agg(
            F.avg("target").alias("label"), F.count("*").alias("count")
        )
        bundles_df = _bundle_rows(materialize(means_df), features, F.col("count"))
        return cls(
            features,
            asdict(settings),
            _fit(GBTRegressor, bundles_df, **settings.spark_params()),
        )

    def _output(self) -> Column:
        return F.col("prediction").alias("predicted")
