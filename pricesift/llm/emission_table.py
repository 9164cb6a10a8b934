"""Distributed emission table for the part of the vocabulary that is too large to broadcast to every task.

Texts are partitioned into blocks, and each block is joined with only the rows for the words it contains. Within a
block, those words are assigned symbol ids in alphabetical order, starting after the symbols shared by all tasks.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesift.llm.rows import stage
from pricesift.operators.skew import salted_join

# Flag bit set on the symbol of each ``rare`` word in a text until ``localised`` looks the word up in the table.
UNRESOLVED_FLAG = np.uint32(2**31)

# Maps text batches and a table of their block-local symbols (``word``, ``by_state``) to result batches.
BlockFunction = Callable[[Iterable[pa.RecordBatch], pa.Table], Iterator[pa.RecordBatch]]


def _apply_per_block(
    texts: DataFrame, words: DataFrame, func: BlockFunction, schema: str
) -> DataFrame:
    text_columns = texts.columns
    word_columns = words.columns

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        if len(text_rows := rows.select(text_columns).filter(rows["word"].is_null())):
            word_rows = (
                rows.select(word_columns)
                .filter(rows["word"].is_valid())
                .sort_by("word")
            )
            yield from func(filter(len, text_rows.to_batches()), word_rows)

    return (
        texts.unionByName(words, allowMissingColumns=True)
        .groupBy("block")
        .applyInArrow(process_block, schema)
    )


def extended(emission: np.ndarray, words: pa.Table) -> np.ndarray:
    """Return the shared emission matrix with the rows for a block's ``words`` appended."""
    block_rows = (
        words["by_state"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, emission.shape[1])
    )
    # Copying is worthwhile even with no rows to append: NumPy requests huge pages, which an unpickled array lacks.
    return np.vstack([emission, block_rows])


class Encoded(NamedTuple):
    """``texts`` with their ``symbols`` and ``block``, and ``members`` pairing each block with each table ``word`` used."""

    texts: DataFrame
    members: DataFrame | None = None


class EmissionTable(NamedTuple):
    """Rows of ``word``, add-one count ``mass`` and ``by_state`` values. ``rows`` is None if all words are broadcast."""

    rows: DataFrame | None = None

    def _with(self, by_state: Column) -> "EmissionTable":
        return (
            self
            if self.rows is None
            else EmissionTable(self.rows.withColumn("by_state", by_state))
        )

    def stored(self) -> "EmissionTable":
        """Materialize the table so that it is computed only once."""
        return (
            self if self.rows is None else EmissionTable(stage(self.rows, "emissions"))
        )

    def totals(self, num_states: int) -> np.ndarray:
        """Return the per-state sum over all words. No other data from the table is collected to the driver."""
        sums = (F.sum(F.col("by_state")[state]) for state in range(num_states))
        return (
            np.zeros(num_states)
            if self.rows is None
            else np.array(self.rows.agg(*sums).first())
        )

    def divided(self, totals: np.ndarray) -> "EmissionTable":
        """Normalize each state's values by that state's total."""
        return self._with(
            F.zip_with(
                "by_state", F.lit(totals.tolist()), lambda value, total: value / total
            )
        )

    def per_mass(self) -> "EmissionTable":
        """Divide each word's values by its ``mass``."""
        return self._with(F.transform("by_state", lambda value: value / F.col("mass")))

    def shared_out(self, prior: np.ndarray) -> "EmissionTable":
        """Distribute each word's ``mass`` across states in proportion to its counts plus ``prior``."""
        smoothed = self._with(
            F.zip_with(
                "by_state", F.lit(prior.tolist()), lambda count, alpha: count + alpha
            )
        )
        total = F.aggregate("by_state", F.lit(0.0), lambda acc, x: acc + x)
        return smoothed._with(
            F.transform("by_state", lambda count: F.col("mass") * count / total)
        )

    def counted(self, counts: DataFrame) -> "EmissionTable":
        """Replace ``by_state`` with the values from ``counts``, keeping the previous values as ``before``."""
        return EmissionTable(
            self.rows.selectExpr("word", "mass", "by_state AS before").join(
                counts, "word"
            )
        )

    def beyond(self, step_size: float) -> "EmissionTable":
        """Extrapolate in log space from ``before``, scaling the step to the current values by ``step_size``."""
        return self._with(
            F.zip_with(
                "before", "by_state", lambda old, new: old * (new / old) ** step_size
            )
        )

    def localised(self, texts: DataFrame, first_symbol: int) -> Encoded:
        """Assign block-local symbols from ``first_symbol`` to words in the table. Other words keep their class symbol."""

        def resolve_symbols(
            batches: Iterable[pa.RecordBatch], words: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                symbols = np.frombuffer(
                    b"".join(batch["symbols"].to_pylist()), np.uint32
                ).copy()
                indices = (
                    pc.index_in(batch["rare"].flatten(), words["word"].combine_chunks())
                    .fill_null(-1)
                    .to_numpy()
                )
                rare = np.flatnonzero(symbols >= UNRESOLVED_FLAG)
                symbols[rare] = np.where(
                    indices < 0, symbols[rare] - UNRESOLVED_FLAG, first_symbol + indices
                )
                sequences = np.split(
                    symbols,
                    pc.binary_length(batch["symbols"]).to_numpy().cumsum()[:-1] // 4,
                )
                resolved = pa.array([sequence.tobytes() for sequence in sequences])
                yield batch.set_column(
                    batch.schema.names.index("symbols"), "symbols", resolved
                )

        if self.rows is None:
            return Encoded(texts)
        rare_words = texts.select("block", F.explode("rare").alias("word")).distinct()
        block_words = stage(
            salted_join(self.rows.select("word"), rare_words, ["word"], "inner"),
            "block-words",
        )
        schema = ", ".join(map(" ".join, texts.dtypes))
        return Encoded(
            stage(
                _apply_per_block(texts, block_words, resolve_symbols, schema), "symbols"
            ),
            block_words,
        )

    def over_blocks(
        self, encoded: Encoded, func: BlockFunction, schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block of texts and the rows it needs. If ``rows`` is None, no shuffle is needed."""
        if self.rows is None:
            empty_words = pa.schema(
                {"word": pa.string(), "by_state": pa.list_(pa.float64())}
            ).empty_table()
            return encoded.texts.mapInArrow(
                lambda batches: func(batches, empty_words), schema
            )
        words = salted_join(
            self.rows.select("word", "by_state"), encoded.members, ["word"], "inner"
        )
        return _apply_per_block(encoded.texts, words, func, schema)
