"""A factorisation machine (FM; Rendle, 2010) over a candidate's features and its one-hot encoded shop domain.

Each input has a linear weight and a short vector of latent factors, and each pairwise interaction is the dot product
of two factor vectors. The model can therefore learn that one shop puts its price in an ``ins`` tag and another deep in
the DOM, without a parameter per pair. Rows are sparse, with at most one domain, and unknown domains contribute nothing.

With the feature factors fixed, fitting a shop reduces to a logistic regression on that shop's rows. Additional shops,
either new or beyond the Spark ML model's capacity, are fitted this way and stored in a distributed table.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.functions.evaluation import once
from pricesift.models.base import TEXT_INDICATORS, FeatureSet, Model
from pricesift.models.factor_passes import Blocks, Parameters
from pricesift.models.grouped_logistic import fit_by_group
from pricesift.operators.metrics import classification_metrics, alias_metrics
from pricesift.operators.sampling import LABEL, SEED, oversample
from pricesift.operators.shops import build_domain_encoding, with_shop_one_hot
from pricesift.operators.skew import join_lookup
from pricesift.session import map_concurrently, materialize, new_scratch_path
from pricesift.sources.files import Folder
from pricesift.sources.tables import write_parquet

# All parameters are broadcast to every executor in each iteration. With 16 factors, this allows a million domains.
MOST_PARAMETER_BYTES = 2**27
# L2 penalty that shrinks an added shop towards the global model. It matters less the more rows the shop has.
SHOP_PENALTY = 10.0


@dataclass(frozen=True)
class FactorisationSettings:
    """FM hyperparameters. AdamW runs up to ``passes`` iterations with weight decay ``penalty``.

    ``row_share`` is the mini-batch fraction. Domains with fewer than ``min_domain_rows`` training rows are not encoded
    and are scored as unseen domains.
    """

    factors: int = 16
    passes: int = 100
    learning_rate: float = 0.05
    penalty: float = 0.001
    row_share: float = 1.0
    min_domain_rows: int = 1


@dataclass(frozen=True)
class PenaltyGrid:
    """L2 penalties to try for added shops. The strongest barely changes the scores of a shop with few pages."""

    penalty: Sequence[float] = (SHOP_PENALTY, 300.0, 10_000.0)

    def __post_init__(self):
        if not self.penalty:
            raise InputError("There must be a penalty to try.")


def _numeric_inputs(features: FeatureSet) -> list[Column]:
    """Return the non-domain inputs, with depth and CSS class length log-scaled to be comparable to the binary flags."""
    scaled = {
        "depth": F.log1p(F.greatest(F.col("depth") + 1, F.lit(0))) / 2,
        "css_len": F.log1p("css_len") / 3,
    }
    return [scaled.get(name, F.col(name)) for name in features.columns]


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _matrix_vector_product(matrix: Iterable[np.ndarray], vector: Column) -> Column:
    return F.transform(F.array(*map(F.lit, matrix)), lambda row: _dot(row, vector))


def _with_feature_vector(
    df: DataFrame, domains: DataFrame, features: FeatureSet
) -> DataFrame:
    """Add the sparse vector column ``features``."""
    numeric_cols = {
        f"_input_{name}": col
        for name, col in zip(features.columns, _numeric_inputs(features))
    }
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "shop_one_hot"], outputCol="features"
    )
    encoded_df = with_shop_one_hot(df.withColumns(numeric_cols), domains, "domain")
    return assembler.transform(encoded_df).drop(
        *numeric_cols, "shop_index", "shop_one_hot"
    )


def _fit_factorisation_machine(
    cells: DataFrame, domains: DataFrame, settings: FactorisationSettings
) -> FMClassificationModel:
    """Fit the FM that Spark ML would produce if each row of ``cells`` were repeated ``count`` times."""
    # With maxIter=0, Spark only validates the hyperparameters and randomly initialises the factors.
    untrained = FMClassifier(
        labelCol=LABEL,
        factorSize=settings.factors,
        maxIter=0,
        stepSize=settings.learning_rate,
        regParam=settings.penalty,
        miniBatchFraction=settings.row_share,
        seed=SEED,
    ).fit(_with_feature_vector(cells.limit(1), domains, TEXT_INDICATORS))
    initial = Parameters(
        untrained.intercept,
        np.column_stack([untrained.linear.toArray(), untrained.factors.toArray()]),
    )

    examples = join_lookup(cells, domains, ["domain"]).select(
        F.coalesce("shop_index", F.lit(-1)).alias("shop"),
        F.col(LABEL).alias("label"),
        F.col("count").alias("copies"),
        *(
            col.alias(name)
            for name, col in zip(
                TEXT_INDICATORS.columns, _numeric_inputs(TEXT_INDICATORS)
            )
        ),
    )
    optimiser_args = (
        settings.passes,
        settings.learning_rate,
        settings.penalty,
        settings.row_share,
    )
    intercept, by_input = Blocks(examples, list(TEXT_INDICATORS.columns)).descend(
        initial, *optimiser_args
    )

    factors = DenseMatrix(
        len(by_input), settings.factors, by_input[:, 1:].ravel(), isTransposed=True
    )
    # Call the JVM constructor directly, since PySpark does not expose it.
    java_class = "org.apache.spark.ml.classification.FMClassificationModel"
    java_model = untrained._new_java_obj(
        java_class, untrained.uid, intercept, DenseVector(by_input[:, 0]), factors
    )
    return untrained._copyValues(
        FMClassificationModel(java_model), {untrained.maxIter: settings.passes}
    )


@dataclass
class ShopInteractions(Model):
    """FM classifier with shop-specific feature interactions.

    The inputs of the FM (``machine``) are the features in order, followed by the ``domains`` ordered by ``shop_index``.
    ``added`` holds each additional ``domain`` with its ``weight``, ``factors`` and per-feature ``effects``.
    """

    kind = "shop_interactions"
    machine: FMClassificationModel
    domains: DataFrame
    added: DataFrame | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, settings: FactorisationSettings = FactorisationSettings()
    ) -> "ShopInteractions":
        """Fit on labelled rows with a ``row_id``. Oversampling balances the classes, and duplicates become weights.

        The FM encodes as many of the largest domains as can be broadcast. The rest are added afterwards.
        """
        examples = oversample(
            df.select("row_id", "domain", LABEL, *TEXT_INDICATORS.columns)
        )
        counts_df = materialize(
            examples.groupBy("domain", LABEL, *TEXT_INDICATORS.columns).count()
        )
        if counts_df.isEmpty():
            raise InputError("There are no rows to train on.")
        spark = df.sparkSession
        folder = new_scratch_path(df.sparkSession, "interactions")
        max_domains = MOST_PARAMETER_BYTES // (8 * (settings.factors + 1))
        domains = write_parquet(
            build_domain_encoding(df, settings.min_domain_rows, max_domains),
            f"{folder}/domains",
        )

        _fit_factorisation_machine(counts_df, domains, settings).write().session(
            spark
        ).save(f"{folder}/machine")
        model = cls.load_state(spark, folder, TEXT_INDICATORS, asdict(settings))
        return model.with_shops(df) if domains.count() == max_domains else model

    def beyond_machine(self, df: DataFrame) -> DataFrame:
        """Return the rows whose domain is non-null and not encoded in the FM."""
        indexed_df = join_lookup(
            df.filter(F.isnotnull("domain")), self.domains, ["domain"]
        )
        return indexed_df.filter("shop_index IS NULL").select(*df.columns)

    def with_shops(
        self, df: DataFrame, penalty: float = SHOP_PENALTY
    ) -> "ShopInteractions":
        """Return a copy extended with the domains in ``df`` that the FM lacks, each fitted on its own labelled rows.

        Class weights are balanced over ``df``. Previously added domains are refitted if they have rows in ``df``.
        Scores for all other domains are unchanged.
        """
        counts_df = materialize(
            df.groupBy("domain", LABEL, *self.features.columns).count()
        )
        totals = dict(counts_df.groupBy(LABEL).sum("count").collect())
        class_weights = [
            max(totals.values()) / totals[label] if label in totals else 0.0
            for label in (0, 1)
        ]
        factors = self.machine.factors.toArray()[: len(self.features.columns)]
        examples = self._with_odds(self.beyond_machine(counts_df)).select(
            F.col("domain").alias("group"),
            (F.col("count") * F.get(F.lit(class_weights), LABEL)).alias("weight"),
            F.col(LABEL).alias("label"),
            F.col("_odds").alias("offset"),
            once(
                F.array_prepend(
                    _matrix_vector_product(
                        factors.T, F.array(*_numeric_inputs(self.features))
                    ),
                    1.0,
                )
            ).alias("inputs"),
        )
        fitted_df = fit_by_group(examples, 1 + factors.shape[1], penalty).selectExpr(
            "`group` AS domain",
            "coefficients[0] AS weight",
            f"slice(coefficients, 2, {factors.shape[1]}) AS factors",
        )
        domain_counts = counts_df.groupBy("domain").agg(F.sum("count").alias("count"))
        eligible_df = domain_counts.filter(
            F.col("count") >= self.params["min_domain_rows"]
        )
        added = fitted_df.join(eligible_df, "domain", "left_semi").withColumn(
            "effects", _matrix_vector_product(factors, F.col("factors"))
        )
        if self.added is not None:
            added = added.union(self.added.join(eligible_df, "domain", "left_anti"))
        return replace(
            self,
            added=write_parquet(
                added, new_scratch_path(df.sparkSession, "added-shops")
            ),
        )

    def with_validated_shops(
        self, train_df: DataFrame, val_df: DataFrame, grid: PenaltyGrid = PenaltyGrid()
    ) -> "ShopInteractions":
        """Apply ``with_shops`` to ``train_df`` using the penalty with the lowest class-balanced log loss on ``val_df``.

        Ties go to the stronger penalty. The selected value is stored in ``params`` as ``shop_penalty``.
        """

        def evaluate_penalty(penalty: float) -> tuple[float, ShopInteractions]:
            model = replace(
                self, params=self.params | {"shop_penalty": penalty}
            ).with_shops(train_df, penalty)
            class_losses = (
                model.score(val_df)
                .groupBy(LABEL)
                .agg(*alias_metrics(classification_metrics(), "log_loss"))
            )
            return class_losses.agg(F.zeroifnull(F.avg("log_loss"))).first()[0], model

        results = map_concurrently(
            train_df.sparkSession, evaluate_penalty, sorted(grid.penalty, reverse=True)
        )
        return min(results, key=itemgetter(0))[1]

    def shop_effects(self) -> DataFrame:
        """Return the shop-specific log-odds ``effect`` of one unit of each feature (``sign``) for each ``domain``."""
        feature_factors, shop_factors = np.split(
            self.machine.factors.toArray(), [len(self.features.columns)]
        )
        effects = pa.table(
            {
                "shop_index": np.arange(len(shop_factors)),
                **dict(zip(self.features.columns, feature_factors @ shop_factors.T)),
            }
        )
        effects_df = self.domains.join(
            self.domains.sparkSession.createDataFrame(effects), "shop_index"
        )
        if self.added is not None:
            effect_cols = (
                F.col("effects")[i].alias(name)
                for i, name in enumerate(self.features.columns)
            )
            effects_df = effects_df.drop("shop_index").unionByName(
                self.added.select("domain", *effect_cols)
            )
        return effects_df.unpivot(
            "domain", list(self.features.columns), "sign", "effect"
        )

    def _with_odds(self, df: DataFrame) -> DataFrame:
        scored_df = self.machine.transform(
            _with_feature_vector(df, self.domains, self.features)
        )
        return scored_df.select(
            *df.columns, vector_to_array(F.col("rawPrediction"))[1].alias("_odds")
        )

    def _score(self, rows: DataFrame) -> DataFrame:
        if "domain" not in rows.columns:
            raise InputError(
                f"The {self.kind} model needs features that its input lacks: domain."
            )
        scored_df = self._with_odds(rows)
        logit = F.col("_odds")
        if self.added is not None:
            scored_df = join_lookup(
                scored_df,
                self.added.selectExpr("domain", "(weight, effects) AS _added"),
                ["domain"],
            )
            shop_logit = F.col("_added.weight") + _dot(
                F.col("_added.effects"), F.array(*_numeric_inputs(self.features))
            )
            logit += F.zeroifnull(shop_logit)
        return scored_df.select(*rows.columns, (1 / (1 + F.exp(-logit))).alias("proba"))

    def _save_state(self, spark: SparkSession, folder: str) -> None:
        self.machine.write().session(spark).save(f"{folder}/machine")
        self.domains.write.parquet(f"{folder}/domains")
        if self.added is not None:
            self.added.write.parquet(f"{folder}/added")

    @classmethod
    def load_state(
        cls,
        spark: SparkSession,
        folder: str,
        features: FeatureSet,
        params: dict[str, Any],
    ) -> Model:
        fm_model = FMClassificationModel.read().session(spark).load(f"{folder}/machine")
        added = (
            spark.read.parquet(f"{folder}/added")
            if Folder(spark, folder).exists("added")
            else None
        )
        return cls(
            features, params, fm_model, spark.read.parquet(f"{folder}/domains"), added
        )
