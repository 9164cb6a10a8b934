"""Test per-group logistic regression against a reference gradient descent implementation."""

import math

import numpy as np
import pytest

from pricesift.errors import InputError
from pricesift.models import grouped_logistic
from pricesift.models.grouped_logistic import fit_by_group
from pricesift.session import create_small_df

SCHEMA = "group string, weight double, label int, offset double, inputs array<double>"
L2_PENALTY = 2.0


def fit_by_gradient_descent(examples: list[tuple]) -> np.ndarray:
    _, weight, label, offset, inputs = map(np.array, zip(*examples))
    coefficients = np.zeros(inputs.shape[1])
    learning_rate = 1 / (L2_PENALTY + weight @ (inputs**2).sum(axis=1) / 4)
    for _ in range(5000):
        errors = 1 / (1 + np.exp(-offset - inputs @ coefficients)) - label
        coefficients -= learning_rate * (
            (weight * errors) @ inputs + L2_PENALTY * coefficients
        )
    return coefficients


@pytest.mark.parametrize("examples_per_block", [20, 2**14])
def test_each_group_converges_regardless_of_block_size(
    spark, monkeypatch, examples_per_block
):
    monkeypatch.setattr(grouped_logistic, "EXAMPLES_PER_BLOCK", examples_per_block)
    samples = np.random.default_rng(0).normal(size=(150, 3)).tolist()
    valid_rows = [
        ("hot", 1.0 + i % 3, int(x + noise > 0), y / 4, [1.0, x])
        for i, (x, y, noise) in enumerate(samples)
    ]
    valid_rows += [("one label", 1.0, 1, 0.0, [1.0, 2.0])] * 50 + [
        ("", 1.0, 0, 0.0, [0.0, 0.0])
    ]
    # The loss is nearly flat at this offset, so a full Newton step greatly overshoots.
    valid_rows += [
        ("confidently wrong", 60.0, 1, -12.0, [1.0, 1.0]),
        ("confidently wrong", 60.0, 0, -12.0, [1.0, 0.5]),
    ]
    invalid_rows = [
        (None, 1.0, 1, 0.0, [1.0, 1.0]),
        *(("hot", weight, 1, 0.0, [1.0, 1.0]) for weight in (None, -1.0, math.nan)),
        *(
            ("odd", 1.0, 1, 0.0, inputs)
            for inputs in (None, [1.0, None], [1.0, math.inf])
        ),
        ("odd", 1.0, None, 0.0, [1.0, 1.0]),
    ]
    actual = dict(
        fit_by_group(
            create_small_df(spark, valid_rows + invalid_rows, SCHEMA), 2, L2_PENALTY
        ).collect()
    )
    assert actual.keys() == {row[0] for row in valid_rows}
    for group, coefficients in actual.items():
        assert coefficients == pytest.approx(
            fit_by_gradient_descent([row for row in valid_rows if row[0] == group]),
            abs=1e-7,
        )


def test_accepts_empty_input_and_rejects_zero_penalty(spark):
    assert fit_by_group(create_small_df(spark, [], SCHEMA), 2, L2_PENALTY).isEmpty()
    with pytest.raises(InputError, match="penalty"):
        fit_by_group(create_small_df(spark, [], SCHEMA), 2, 0.0)
