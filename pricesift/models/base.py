"""Base model interface: feature set definitions, input validation and metadata persistence."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.functions.numbers import finite
from pricesift.operators import features
from pricesift.sources.files import Folder

METADATA_FILE = "model.json"


@dataclass(frozen=True)
class FeatureSet:
    """Ordered feature columns and the function that derives them from training rows or parsed candidates."""

    name: str
    columns: tuple[str, ...]
    derive: Callable[[DataFrame], DataFrame]


def _with_filled_price_features(rows: DataFrame) -> DataFrame:
    return features.with_price_features(
        rows.withColumn("value_clean", F.zeroifnull(finite(F.col("value_clean"))))
    )


UNSCALED = FeatureSet("unscaled", features.BASIC_FEATURES, features.drop_invalid)
BASIC = FeatureSet("basic", features.BASIC_FEATURES, features.with_basic_features)
EXTENDED = FeatureSet(
    "extended", features.EXTENDED_FEATURES, features.with_extended_features
)
PRICE = FeatureSet("price", features.PRICE_FEATURES, features.with_price_features)
# Price features excluding the price value, whose magnitude is not comparable across currencies.
LAYOUT = FeatureSet("layout", features.PRICE_FEATURES[1:], features.with_price_features)
FILLED_PRICE = FeatureSet(
    "filled_price", features.PRICE_FEATURES, _with_filled_price_features
)
# Layout features with indicators extracted from the candidate's text, which stored training rows do not include.
TEXT_INDICATORS = FeatureSet(
    "text_signs", LAYOUT.columns, features.with_price_text_features
)
# Raw input columns for models that derive the layout features internally.
RAW = FeatureSet(
    "unprepared",
    ("source", "value_clean", "depth", "tag", "css_len"),
    lambda rows: rows,
)
FEATURE_SETS = {
    fs.name: fs
    for fs in (
        UNSCALED,
        BASIC,
        EXTENDED,
        PRICE,
        LAYOUT,
        FILLED_PRICE,
        TEXT_INDICATORS,
        RAW,
    )
}


@dataclass
class Model(ABC):
    """Base class for fitted models. ``params`` holds the training hyperparameters."""

    kind: ClassVar[str]
    features: FeatureSet
    params: dict[str, Any]

    def score(self, rows: DataFrame) -> DataFrame:
        """Check that the feature columns exist, then add ``proba`` (or ``predicted`` for a regressor)."""
        if missing := [
            name for name in self.features.columns if name not in rows.columns
        ]:
            raise InputError(
                f"The {self.kind} model needs features that its input lacks: {', '.join(missing)}."
            )
        return self._score(rows)

    def score_candidates(self, candidates: DataFrame) -> DataFrame:
        """Derive features as in training and score parsed candidates, preserving the unclipped ``value_clean``."""
        features_df = self.features.derive(
            candidates.withColumn("_value", F.col("value_clean"))
        )
        return (
            self.score(features_df)
            .withColumn("value_clean", F.col("_value"))
            .drop("_value")
        )

    def save(self, spark: SparkSession, folder: str, **extra_metadata: Any) -> None:
        """Save the model to a new folder. The metadata file, which includes ``extra_metadata``, is written last."""
        self._save_state(spark, f"{folder}/state")
        metadata = {
            "kind": self.kind,
            "feature_set": self.features.name,
            "features": self.features.columns,
            "params": self.params,
            **extra_metadata,
        }
        Folder(spark, folder).write_text(METADATA_FILE, json.dumps(metadata, indent=1))

    @abstractmethod
    def _score(self, rows: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _save_state(self, spark: SparkSession, folder: str) -> None: ...

    @classmethod
    @abstractmethod
    def load_state(
        cls,
        spark: SparkSession,
        folder: str,
        features: FeatureSet,
        params: dict[str, Any],
    ) -> "Model":
        """Load a model from the fitted state saved in ``folder``."""
