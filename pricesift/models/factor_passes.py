"""Distributed training of a factorisation machine on weighted examples.

Reproduces the updates of Spark ML's ``FMClassifier``, which does not support sample weights and would scan every
duplicate row in every iteration. Here duplicates form a single weighted example. Examples are sorted by shop and split
into blocks, so each block returns gradients for only a few shops and a large shop spans many blocks.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesift.operators.ordering import with_row_index
from pricesift.operators.sampling import SEED
from pricesift.session import materialize, compute_num_partitions

EXAMPLES_PER_BLOCK = 2**14
BLOCKS_PER_TASK = (1, 32)
_BETA1 = 0.9
_BETA2 = 0.999
_EPSILON = 1e-8
# Training stops early once the update norm falls below this fraction of the parameter norm.
_TOLERANCE = 1e-6
_GRADIENT_SCHEMA = "block bigint, copies double, intercept double, inputs array<bigint>, gradient array<double>"


class Parameters(NamedTuple):
    """Model parameters. ``by_input`` has a row per feature, then per shop: the linear weight, then the factors."""

    intercept: float
    by_input: np.ndarray


def _compute_block_gradient(
    examples: np.ndarray, copies: np.ndarray, params: Parameters
) -> dict:
    """Compute the gradient of a block's total log loss for the intercept and the ``inputs`` present in the block."""
    shops = examples[:, 0].astype(np.int64)
    labels = examples[:, 1]
    features = examples[:, 3:]
    feature_params = params.by_input[: features.shape[1]]
    first_known = shops.searchsorted(0)
    shop_params = params.by_input[len(feature_params) + shops[first_known:]]
    features_sq = np.square(features)
    sums = features @ feature_params
    sum_squares = features_sq @ np.square(feature_params[:, 1:]).sum(axis=1)
    sums[first_known:] += shop_params
    sum_squares[first_known:] += np.square(shop_params[:, 1:]).sum(axis=1)
    logits = (
        params.intercept
        + sums[:, 0]
        + (np.square(sums[:, 1:]).sum(axis=1) - sum_squares) / 2
    )
    errors = copies * (np.exp(-np.logaddexp(0, -logits)) - labels)

    row_grads = errors[:, None] * sums
    row_grads[:, 0] = errors
    unique_shops, shop_offsets = np.unique(shops[first_known:], return_index=True)
    indices = np.append(
        np.arange(len(feature_params)), len(feature_params) + unique_shops
    )
    shop_grads = np.add.reduceat(row_grads[first_known:], shop_offsets)
    gradient = np.vstack([features.T @ row_grads, shop_grads])
    # Subtract the self-interaction terms, since an input does not interact with itself.
    gradient[:, 1:] -= (
        np.append(errors @ features_sq, shop_grads[:, 0])[:, None]
        * params.by_input[indices, 1:]
    )
    return {
        "copies": float(copies.sum()),
        "intercept": errors.sum(),
        "inputs": indices,
        "gradient": gradient.ravel(),
    }


def _compute_block_gradients(
    sent: Broadcast,
    width: int,
    pass_no: int,
    row_share: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_struct_array()):
        block_id = block["block"].as_py()
        examples = block["examples"].values.to_numpy().reshape(-1, width)
        copies = examples[:, 2]
        if row_share < 1:
            copies = np.random.default_rng([SEED, pass_no, block_id]).binomial(
                copies.astype(np.int64), row_share
            )
        block_gradient = _compute_block_gradient(
            examples, copies, Parameters(*sent.value)
        )
        yield pa.RecordBatch.from_pylist([{"block": block_id, **block_gradient}])


class Blocks:
    """Deduplicated training examples, packed into one row per block.

    Each example has a ``shop`` (-1 if unknown), a ``label``, a duplicate count (``copies``) and the ``feature_cols``.
    """

    def __init__(self, examples: DataFrame, feature_cols: list[str]):
        columns = ["shop", "label", "copies", *feature_cols]
        examples = materialize(examples.select(*columns))
        num_partitions = compute_num_partitions(
            math.ceil(examples.count() / EXAMPLES_PER_BLOCK), BLOCKS_PER_TASK
        )
        indexed_df = with_row_index(examples, columns, "position").select(
            F.floor(F.col("position") / EXAMPLES_PER_BLOCK).cast("int").alias("block"),
            F.array(*columns).cast("array<double>").alias("example"),
        )
        packed = F.flatten(F.sort_array(F.collect_list("example"))).alias("examples")
        self._blocks = materialize(
            indexed_df.repartitionById(num_partitions, "block")
            .groupBy("block")
            .agg(packed)
        )
        self._width = len(columns)

    def _gradient(
        self, params: Parameters, pass_no: int, row_share: float
    ) -> np.ndarray | None:
        """Return the mean gradient (intercept first) over a random mini-batch, or None if the mini-batch is empty."""
        params_bc = self._blocks.sparkSession.sparkContext.broadcast(tuple(params))
        sums = self._blocks.mapInArrow(
            partial(
                _compute_block_gradients, params_bc, self._width, pass_no, row_share
            ),
            _GRADIENT_SCHEMA,
        )
        sums = sums.toArrow().sort_by("block")
        params_bc.destroy()
        if not (sample_size := sums["copies"].to_numpy().sum()):
            return None
        indices, gradients = (
            sums[name].combine_chunks().flatten().to_numpy()
            for name in ("inputs", "gradient")
        )
        input_grads = np.zeros_like(params.by_input)
        np.add.at(input_grads, indices, gradients.reshape(len(indices), -1))
        return np.append(sums["intercept"].to_numpy().sum(), input_grads) / sample_size

    def descend(
        self,
        initial: Parameters,
        passes: int,
        rate: float,
        decay: float,
        row_share: float,
    ) -> Parameters:
        """Run up to ``passes`` iterations of AdamW (Loshchilov and Hutter, 2019) and return the fitted parameters."""
        flat_params = np.append(*initial)
        by_input = flat_params[1:].reshape(initial.by_input.shape)
        momentum, variance, num_steps = 0.0, 0.0, 0
        for pass_no in range(passes):
            if (
                gradient := self._gradient(
                    Parameters(flat_params[0], by_input), pass_no, row_share
                )
            ) is None:
                continue
            num_steps += 1
            momentum = _BETA1 * momentum + (1 - _BETA1) * gradient
            variance = _BETA2 * variance + (1 - _BETA2) * np.square(gradient)
            denominator = np.sqrt(variance / (1 - _BETA2**num_steps)) + _EPSILON
            update = (
                rate * momentum / (1 - _BETA1**num_steps) / denominator
                + decay * flat_params
            )
            flat_params -= update
            if num_steps > 1 and np.square(update).sum() < _TOLERANCE**2 * max(
                np.square(flat_params).sum(), 1
            ):
                break
        return Parameters(float(flat_params[0]), by_input)
