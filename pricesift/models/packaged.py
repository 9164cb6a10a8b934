"""The gradient-boosted classifier and its feature engineering, packaged as a single Spark ML pipeline.

The pipeline uses only built-in Spark stages, so ``PipelineModel.load`` can read a saved version's ``state`` directory
from any Spark language without this library. It takes raw candidates and adds only the ``proba`` column.
"""

from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from pricesift.functions.evaluation import to_sql_expression
from pricesift.functions.numbers import is_finite
from pricesift.models.base import RAW, FeatureSet, Model
from pricesift.models.trees import BoostedClassifier
from pricesift.operators.features import stored_price_features
from pricesift.sources.tables import TABLE_SCHEMAS, to_ddl

# Prefix for intermediate columns, to avoid name collisions with the caller's columns.
_INTERNAL_PREFIX = "_pricesift_"


@dataclass
class PackagedClassifier(Model):
    """Classifier that preserves all input rows. ``proba`` is null if and only if ``value_clean`` is not a finite number."""

    kind = "packaged_trees"
    pipeline: PipelineModel

    @classmethod
    def of(
        cls, spark: SparkSession, classifier: BoostedClassifier
    ) -> "PackagedClassifier":
        """Prepend feature engineering stages to ``classifier``, generating their SQL from the code used in training."""
        column_types = {
            name: TABLE_SCHEMAS["training_rows"][name] for name in RAW.columns
        }
        cast_exprs = {
            _INTERNAL_PREFIX + name: f"try_cast({name} AS {dtype})"
            for name, dtype in column_types.items()
        }
        schema_df = spark.createDataFrame(
            [],
            to_ddl(
                {_INTERNAL_PREFIX + name: dtype for name, dtype in column_types.items()}
            ),
        )
        derived_cols = stored_price_features(
            lambda name: schema_df[_INTERNAL_PREFIX + name]
        ) | {"value_clean": schema_df[f"{_INTERNAL_PREFIX}value_clean"]}
        feature_exprs = {
            f"{_INTERNAL_PREFIX}feature_{name}": to_sql_expression(
                schema_df, derived_cols[name]
            )
            for name in classifier.features.columns
        }

        features_col = f"{_INTERNAL_PREFIX}features"
        probability_col = f"{_INTERNAL_PREFIX}probabilities"
        ensemble = (
            classifier.ensemble.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(probability_col)
        )
        # SQL cannot index an ML vector, so parse its string representation, which keeps full precision.
        proba_expr = (
            f"double(btrim(substring_index(string({probability_col}), ',', -1), ']'))"
        )
        is_valid = to_sql_expression(schema_df, is_finite(derived_cols["value_clean"]))
        internal_cols = ", ".join(
            [*cast_exprs, *feature_exprs, features_col, probability_col]
        )
        stages = [
            *map(_make_column_transformer, (cast_exprs, feature_exprs)),
            VectorAssembler(
                inputCols=list(feature_exprs),
                outputCol=features_col,
                handleInvalid="keep",
            ),
            ensemble.setRawPredictionCol("").setPredictionCol(""),
            _make_column_transformer(
                {"proba": f"if({is_valid}, {proba_expr}, NULL)"},
                f"* EXCEPT ({internal_cols})",
            ),
        ]
        return cls(RAW, classifier.params, PipelineModel(stages))

    def _score(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(df.drop("proba"))

    def _save_state(self, spark: SparkSession, path: str) -> None:
        self.pipeline.write().session(spark).save(path)

    @classmethod
    def load_state(
        cls,
        spark: SparkSession,
        path: str,
        features: FeatureSet,
        params: dict[str, Any],
    ) -> Model:
        return cls(features, params, PipelineModel.read().session(spark).load(path))


def _make_column_transformer(
    columns: dict[str, str], kept: str = "*"
) -> SQLTransformer:
    select_exprs = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return SQLTransformer(statement=f"SELECT {kept}, {select_exprs} FROM __THIS__")
