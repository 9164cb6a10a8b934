"""A fit runs millions of mini-batch steps, so each step must group rows by shop without sorting."""

import numpy as np
import pytest

from pricesift.models.perceptron import Architecture


def test_step_sums_gradients_per_shop_without_sorting(monkeypatch):
    rng = np.random.default_rng(1)
    architecture = Architecture(3, (5,), "tanh", 9, 2)
    weights = rng.normal(size=architecture.initial_weights(rng).size)
    shops = np.array([7, 0, 7, 3, 8, 3, 7])
    batch = rng.normal(size=(7, 3)), shops, np.arange(7.0) % 2, rng.random(7)
    expected = np.zeros(weights.size)
    for i in range(7):
        for indices, values in architecture.gradients(
            weights, *(column[i : i + 1] for column in batch)
        ):
            expected[indices] += values / 7

    for name in ("unique", "sort", "argsort"):
        monkeypatch.setattr(
            np, name, lambda *_, **__: pytest.fail("A step sorted its rows.")
        )
    _, (indices, values) = architecture.gradients(weights, *batch)
    monkeypatch.undo()
    assert np.array_equal(
        indices,
        np.arange(weights.size - 18, weights.size).reshape(9, 2)[[0, 3, 7, 8]].ravel(),
    )
    assert values == pytest.approx(expected[indices], rel=1e-12)
