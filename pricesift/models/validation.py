"""An evaluator and estimator that let Spark ML's built-in tuners select hyperparameters by per-page ranking accuracy."""

from collections.abc import Iterator, Sequence

from pyspark.ml import Estimator
from pyspark.ml import Model as Stage
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesift.models.base import Model
from pricesift.models.grids import NetworkGrid, TreeGrid
from pricesift.operators.metrics import top_k_accuracy
from pricesift.operators.sampling import TRAIN


class TopKAccuracy(Evaluator, DefaultParamsReadable, DefaultParamsWritable):
    """The fraction of pages where the user's price is in the top ``k`` rows by ``proba``, or 0 if there are no pages.

    The metric is computed per page, so all rows of a page must be in the same fold, as ``assign_page_folds`` ensures.
    """

    k = Param(
        Params._dummy(),
        "k",
        "how many of a page's best rows count",
        TypeConverters.toInt,
    )
    rule = Param(
        Params._dummy(),
        "rule",
        "when two prices match: exact, strict or close",
        TypeConverters.toString,
    )

    def __init__(self, k: int = 3, rule: str = "exact"):
        super().__init__()
        self._set(k=k, rule=rule)

    def by_group(self, scored_df: DataFrame, *group_cols: str) -> DataFrame:
        """Compute ``accuracy`` grouped by ``group_cols`` in a single pass."""
        metrics_df = top_k_accuracy(
            scored_df,
            group_cols,
            [self.getOrDefault(self.k)],
            [self.getOrDefault(self.rule)],
        )
        return metrics_df.select(
            *group_cols, F.zeroifnull("accuracy").alias("accuracy")
        )

    def _evaluate(self, dataset: DataFrame) -> float:
        return self.by_group(dataset).first()["accuracy"]


class ScoringTransformer(Stage):
    """Wraps a fitted ``model`` as a Spark ML stage that adds the ``proba`` column."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.score(dataset)


class BalancedClassifier(Estimator):
    """Fits hyperparameter grid points, computing class weights only from the input data (e.g. the training folds)."""

    settings = Param(Params._dummy(), "settings", "the point of the grid to fit")

    def __init__(self, grid: TreeGrid | NetworkGrid):
        super().__init__()
        self._grid = grid
        self._setDefault(settings=grid.points()[0])

    def param_maps(self) -> list[dict]:
        """Return the grid as Spark ML param maps. The lowest settings come first, so tuners prefer them in a tie."""
        return [{self.settings: point} for point in self._grid.points()]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, ScoringTransformer]]:
        """Return an iterator of (index, model) pairs. Data is prepared once, and threads can fit models concurrently."""
        fit = self._grid.fitter(dataset.withColumn("split", F.lit(TRAIN)))
        grid_points = [
            self.extractParamMap(params)[self.settings] for params in paramMaps
        ]
        return map(
            lambda index: (index, ScoringTransformer(fit(grid_points[index]))),
            range(len(grid_points)),
        )

    def _fit(self, dataset: DataFrame) -> ScoringTransformer:
        return next(self.fitMultiple(dataset, [{}]))[1]
