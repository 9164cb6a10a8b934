"""Choose the number of boosted trees by early stopping on the validation loss.

Spark's built-in early stopping halts at the first tree that increases the loss. That works for smooth loss curves but
stops too early on noisy ones, so it is only used to size the next fit. Trees are seeded by their index, so a longer fit
reproduces the trees of a shorter one before adding more. The tree count doubles with each fit until the loss plateaus.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from pricesift.errors import InputError
from pricesift.models.trees import BoostedClassifier, BoostingSettings


class LossCurvePoint(NamedTuple):
    """Training and validation log loss after ``trees`` boosting iterations."""

    trees: int
    train_loss: float
    validation_loss: float
    is_best: bool


def find_early_stopping_point(
    losses: Sequence[float], patience: int
) -> tuple[int, int]:
    """Return the best tree count and the stopping point: ``patience`` trees later, or the end of the curve."""
    best_index = 0
    for index, loss in enumerate(losses):
        if loss < losses[best_index]:
            best_index = index
        elif index - best_index == patience:
            return best_index + 1, index + 1
    return best_index + 1, len(losses)


def fit_with_early_stopping(
    train_df: DataFrame,
    validation_df: DataFrame,
    settings: BoostingSettings,
    patience: int,
) -> tuple[BoostedClassifier, list[LossCurvePoint]]:
    """Return the classifier with the best tree count (at most ``settings.trees``) and the loss curve up to the stop.

    Both DataFrames must come from ``build_balanced_bundles``. The curve ends after ``patience`` consecutive trees
    that fail to improve on the lowest validation loss so far.
    """
    if patience < 1:
        raise InputError("The patience must be at least one tree.")
    model = BoostedClassifier.fit_while_improving(train_df, validation_df, settings)
    while True:
        validation_losses = model.loss_by_tree(validation_df)
        best_iteration, last_iteration = find_early_stopping_point(
            validation_losses, patience
        )
        if last_iteration in (best_iteration + patience, settings.trees):
            break
        model = BoostedClassifier.fit(
            train_df,
            replace(
                settings, trees=min(settings.trees, 2 * (last_iteration + patience))
            ),
        )
    curve = zip(
        range(1, last_iteration + 1), model.loss_by_tree(train_df), validation_losses
    )
    return model.first_trees(best_iteration), [
        LossCurvePoint(num_trees, *losses, num_trees == best_iteration)
        for num_trees, *losses in curve
    ]
