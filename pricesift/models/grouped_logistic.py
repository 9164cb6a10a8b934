"""Per-group L2-regularised logistic regression, for any number of groups of any size.

Each group is fitted by Newton's method with a backtracking line search. An iteration needs only sums over the group's
examples, so large groups are split into blocks whose partial sums Spark aggregates once per iteration. A group that
fits in one block runs the same iterations within a single task. Coefficients are never collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.operators.skew import salted_join
from pricesift.session import materialize

EXAMPLES_PER_BLOCK = 2**14
# A fit has converged when the expected decrease from its next step is below this fraction of the loss.
_TOLERANCE = 1e-10
# A step is accepted if it achieves this fraction of its expected loss decrease (Armijo, 1966).
_ARMIJO_COEFFICIENT = 1e-4
_SEARCH_STATE_SCHEMA = (
    "group string, best array<double>, loss double, step array<double>, promise double"
)
_SEARCH_RESULT_SCHEMA = f"{_SEARCH_STATE_SCHEMA}, is_over boolean"


class _Search(NamedTuple):
    """Newton solver state for one group.

    Holds the ``best`` coefficients so far, their ``loss``, the next ``step`` and its expected decrease (``promise``).
    """

    best: np.ndarray
    loss: float
    step: np.ndarray
    promise: float

    @classmethod
    def start(cls, size: int) -> "_Search":
        return cls(np.zeros(size), math.inf, np.zeros(size), 1.0)

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Search":
        return cls(*(np.float64(row[name].as_py()) for name in cls._fields))

    @property
    def is_over(self) -> bool:
        return bool(self.promise <= _TOLERANCE * (1 + self.loss) < math.inf)

    def as_row(self, group: pa.Scalar) -> dict:
        return {"group": group.as_py(), **self._asdict(), "is_over": self.is_over}

    def sums(self, block: pa.ListScalar) -> np.ndarray:
        """Return a block's loss, gradient and Hessian at ``best + step``, concatenated into a flat array."""
        examples = block.values.to_numpy().reshape(-1, 3 + len(self.best))
        (weight, label, offset), inputs = examples[:, :3].T, examples[:, 3:]
        logits = offset + inputs @ (self.best + self.step)
        pos_loss = np.logaddexp(0, -logits)
        neg_loss = np.logaddexp(0, logits)
        gradient = (weight * (np.exp(-pos_loss) - label)) @ inputs
        hessian = (weight * np.exp(-pos_loss - neg_loss) * inputs.T) @ inputs
        return np.concatenate(
            [[weight @ np.where(label, pos_loss, neg_loss)], gradient, hessian.ravel()]
        )

    def advanced(self, sums: np.ndarray, penalty: float) -> "_Search":
        """Return the next state given the ``sums`` over all blocks, either accepting the step or halving it."""
        trial = self.best + self.step
        size = len(self.best)
        loss = sums[0] + penalty * trial @ trial / 2
        if loss > self.loss - _ARMIJO_COEFFICIENT * self.promise:
            return self._replace(step=self.step / 2, promise=self.promise / 2)
        gradient = sums[1 : size + 1] + penalty * trial
        step = np.linalg.solve(
            sums[size + 1 :].reshape(size, size) + penalty * np.eye(size), -gradient
        )
        if not math.isfinite(expected_decrease := -gradient @ step):
            raise OverflowError(
                "The inputs of a logistic regression are too large to square."
            )
        return _Search(trial, loss, step, expected_decrease)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _fit_locally(
    size: int, penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def fit_block(block: pa.StructScalar) -> dict:
        state = _Search.start(size)
        while not state.is_over:
            state = state.advanced(state.sums(block["examples"]), penalty)
        return state.as_row(block["group"])

    for batch in filter(len, batches):
        yield pa.RecordBatch.from_pylist(list(map(fit_block, _iter_rows([batch]))))


def _compute_block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sums = [
            _Search.of(block).sums(block["examples"]) for block in _iter_rows([batch])
        ]
        yield batch.select(["group", *_Search._fields]).append_column(
            "sums", pa.array(sums)
        )


def _fit_distributed(
    blocks: DataFrame, groups: DataFrame, size: int, penalty: float
) -> Iterator[DataFrame]:
    """Fit ``groups`` that span several blocks (``parts``), yielding the newly converged states after each iteration."""

    def update_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for row in _iter_rows(batches):
            total = total + row["sums"].values.to_numpy()
        yield pa.RecordBatch.from_pylist(
            [_Search.of(row).advanced(total, penalty).as_row(row["group"])]
        )

    active_df = groups.select("group").withColumns(
        {n: F.lit(v) for n, v in _Search.start(size)._asdict().items()}
    )
    while not active_df.isEmpty():
        exploded_df = active_df.join(groups, "group").withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        sums_df = blocks.join(exploded_df, ["group", "block"]).mapInArrow(
            _compute_block_sums, f"{_SEARCH_STATE_SCHEMA}, sums array<double>"
        )
        states_df = materialize(
            sums_df.groupBy("group").applyInArrow(update_state, _SEARCH_RESULT_SCHEMA)
        )
        yield states_df.filter("is_over")
        active_df = states_df.filter("NOT is_over")


def fit_by_group(examples: DataFrame, size: int, penalty: float) -> DataFrame:
    """Fit ``size`` ``coefficients`` per ``group``, modelling the log odds as ``offset + dot(inputs, coefficients)``.

    Minimises the log loss of ``label``, weighted by ``weight``, plus ``penalty / 2`` times the coefficients' squared L2
    norm. The optimum is unique, even for a single-class group. Duplicate examples are merged by summing their weights.
    Examples with a null group, a non-positive weight, or any null or non-finite value are dropped.
    """
    if not penalty > 0:
        raise InputError("The penalty must be positive.")
    values = F.concat(
        F.array("label", "offset").cast("array<double>"),
        F.col("inputs").cast("array<double>"),
    )
    is_finite = F.forall(
        F.array_append("numbers", F.col("weight")), lambda x: F.abs(x) < math.inf
    )
    typed_df = examples.select(
        F.col("group").cast("string"),
        F.col("weight").cast("double"),
        values.alias("numbers"),
    )
    grouped = typed_df.filter(
        F.isnotnull("group") & (F.col("weight") > 0) & is_finite
    ).groupBy("group", "numbers")
    deduped_df = materialize(
        grouped.agg(F.array_prepend("numbers", F.sum("weight")).alias("example")).drop(
            "numbers"
        )
    )

    large_group_sizes = materialize(
        deduped_df.groupBy("group").count().filter(F.col("count") > EXAMPLES_PER_BLOCK)
    )
    large_groups = large_group_sizes.select(
        "group", F.ceil(F.col("count") / EXAMPLES_PER_BLOCK).alias("parts")
    )
    joined_df = salted_join(
        large_groups, deduped_df, ["group"], "right", large_group_sizes
    )
    by_block = joined_df.groupBy(
        "group", F.pmod(F.xxhash64("example"), "parts").alias("block")
    )
    blocks = materialize(
        by_block.agg(
            F.flatten(F.sort_array(F.collect_list("example"))).alias("examples")
        )
    )

    local_fits = blocks.filter("block IS NULL").mapInArrow(
        partial(_fit_locally, size, penalty), _SEARCH_RESULT_SCHEMA
    )
    all_fits = reduce(
        DataFrame.union,
        _fit_distributed(blocks, large_groups, size, penalty),
        local_fits,
    )
    return all_fits.select(
        "group",
        F.zip_with("best", "step", lambda best, step: best + step).alias(
            "coefficients"
        ),
    )
