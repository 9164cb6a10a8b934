"""Hyperparameter grids, with the fitting and logging logic each model family uses during a search."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple, dataclass, fields
from itertools import product
from typing import Any, ClassVar

from pyspark.sql import DataFrame

from pricesift.errors import InputError
from pricesift.models.base import LAYOUT, Model
from pricesift.models.network import Examples, Network, NetworkSettings
from pricesift.models.perceptron import SOLVERS
from pricesift.models.trees import (
    BoostedClassifier,
    BoostingSettings,
    build_balanced_bundles,
)
from pricesift.operators.sampling import TRAIN, part
from pricesift.operators.tuning_analysis import NETWORK_MODEL_NAME


def _expand_grid(grid: "TreeGrid | NetworkGrid", settings_type: type) -> list:
    names = [field.name for field in fields(grid)]
    if not all(astuple(grid)):
        raise InputError("A grid needs at least one value for each setting.")
    return sorted(
        {
            settings_type(**dict(zip(names, values)))
            for values in product(*astuple(grid))
        }
    )


@dataclass(frozen=True)
class TreeGrid:
    """Hyperparameter grid over ``BoostingSettings``."""

    model_name: ClassVar[str] = BoostedClassifier.kind
    feature_share: Sequence[float] = (0.8, 1.0)
    learning_rate: Sequence[float] = (0.001, 0.01, 0.1)
    max_depth: Sequence[int] = (5, 7, 10, 12, 15)
    trees: Sequence[int] = (100, 250, 500, 1000)
    row_share: Sequence[float] = (0.4, 0.6, 0.8)

    def points(self) -> list[BoostingSettings]:
        """Return all hyperparameter combinations in ascending order."""
        return _expand_grid(self, BoostingSettings)

    @staticmethod
    def fitter(df: DataFrame) -> Callable[[BoostingSettings], Model]:
        """Return a function that fits a model for one grid point on the training split of ``df``."""
        bundles = build_balanced_bundles(part(df, TRAIN))
        return lambda settings: BoostedClassifier.fit(bundles, settings)

    @staticmethod
    def logged_as(settings: BoostingSettings) -> dict[str, Any]:
        """Return the hyperparameters to record in the tuning log."""
        return asdict(settings)


@dataclass(frozen=True)
class NetworkGrid:
    """Hyperparameter grid over a subset of ``NetworkSettings``.

    The defaults cover the range that performs well on the layout features. Single hidden layers, logistic activations,
    a learning rate of 0.0003 and an L2 penalty of 0.3 all gave a higher final loss.
    """

    model_name: ClassVar[str] = NETWORK_MODEL_NAME
    hidden: Sequence[Sequence[int]] = ((48, 24), (96, 48, 24))
    activation: Sequence[str] = ("relu", "tanh")
    solver: Sequence[str] = tuple(SOLVERS)
    alpha: Sequence[float] = (0.0, 0.03)
    learning_rate: Sequence[float] = (0.003, 0.01, 0.03)
    max_passes: Sequence[int] = (1000,)

    def points(self) -> list[NetworkSettings]:
        """Return all hyperparameter combinations in ascending order."""
        return _expand_grid(self, NetworkSettings)

    @staticmethod
    def fitter(df: DataFrame) -> Callable[[NetworkSettings], Model]:
        """Return a function that fits a model for one grid point on the training split of ``df``."""
        examples = Examples.of(part(df, TRAIN), LAYOUT)
        return lambda settings: Network.fit_examples(examples, settings).network

    @staticmethod
    def logged_as(settings: NetworkSettings) -> dict[str, Any]:
        """Return the hyperparameters, keyed by the names the tuning log analysis expects."""
        return {
            "activation": settings.activation,
            "alpha": settings.alpha,
            "hidden_layer_sizes": settings.hidden,
            "learning_rate_init": settings.learning_rate,
            "max_iter": settings.max_passes,
            "solver": settings.solver,
        }


@dataclass(frozen=True)
class ModelFamilyGrids:
    """A grid, or a dict of its fields, for each model family. Families without a grid are skipped."""

    boosted_trees: TreeGrid | dict | None = TreeGrid()
    network: NetworkGrid | dict | None = NetworkGrid()

    def by_family(self) -> dict[str, TreeGrid | NetworkGrid]:
        """Return the configured grids, keyed by model family name."""
        specs = (BoostedClassifier.kind, TreeGrid, self.boosted_trees), (
            Network.kind,
            NetworkGrid,
            self.network,
        )
        grids = {
            name: grid_type(**grid) if isinstance(grid, dict) else grid
            for name, grid_type, grid in specs
        }
        return {name: grid for name, grid in grids.items() if grid}
