"""A k-nearest-neighbours classifier whose state is a distributed table, so it need not fit on one machine."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pricesift.models.base import UNSCALED, FeatureSet, Model
from pricesift.operators.neighbours import (
    DEFAULT_K,
    select_eligible_points,
    with_knn_proba,
)
from pricesift.session import materialize


@dataclass
class NeighbourVote(Model):
    """Scores a candidate by the fraction of matches among its k nearest training rows."""

    kind = "neighbour_vote"
    training: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, k: int = DEFAULT_K) -> "NeighbourVote":
        """Store the training rows that have valid features."""
        return cls(UNSCALED, {"k": k}, UNSCALED.derive(df))

    def _score(self, rows: DataFrame) -> DataFrame:
        return with_knn_proba(materialize(rows), self.training, self.params["k"])

    def _save_state(self, spark: SparkSession, folder: str) -> None:
        select_eligible_points(self.training, self.params["k"]).write.parquet(folder)

    @classmethod
    def load_state(
        cls,
        spark: SparkSession,
        folder: str,
        features: FeatureSet,
        params: dict[str, Any],
    ) -> Model:
        return cls(features, params, spark.read.parquet(folder))
