"""Streaming job for the console logs of running hyperparameter searches."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricesift.jobs.outcome import Outcome, finish_job
from pricesift.operators.tuning_analysis import best_per_search
from pricesift.operators.tuning_logs import (
    LINES_PER_BLOCK,
    assemble_blocks,
    extract_block_lines,
)
from pricesift.sources.table_kinds import BEST_RESULTS
from pricesift.sources.tables import TABLE_SCHEMAS, to_ddl
from pricesift.streaming.runner import TriggerConfig, stream_to_table, read_stream

# State is keyed by 1,024-line log segment, so the state per key stays bounded as a log grows.
_STRETCH_BITS = 10
_FRAGMENT_COLUMNS = {
    "line_no": "bigint",
    "offset": "int",
    "header": "string",
    "metric": "double",
}
_STATE_SCHEMA = f"finished binary, waiting array<struct<{to_ddl(_FRAGMENT_COLUMNS)}>>"


def _emit_completed_blocks(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit each block's fragments when it first completes, keeping only one bit in state for deduplication."""
    bitmap_bytes, pending = state.get if state.exists else (b"", [])
    completed_bitmap = int.from_bytes(bitmap_bytes)
    blocks = defaultdict(dict)
    output_rows = []
    incoming = (
        fragment
        for pdf in batches
        for fragment in zip(*(pdf[name].tolist() for name in _FRAGMENT_COLUMNS))
    )
    for fragment in chain(map(tuple, pending), incoming):
        line_no, offset, *_ = fragment
        block_mask = 1 << line_no % 2**_STRETCH_BITS
        if not completed_bitmap & block_mask:
            blocks[line_no][offset] = fragment
            if len(blocks[line_no]) == LINES_PER_BLOCK:
                completed_bitmap |= block_mask
                output_rows += blocks.pop(line_no).values()
    pending = [fragment for block in blocks.values() for fragment in block.values()]
    state.update((completed_bitmap.to_bytes(2**_STRETCH_BITS // 8), pending))
    if output_rows:
        yield pd.DataFrame(output_rows, columns=list(_FRAGMENT_COLUMNS)).assign(
            log_id=key[0]
        )


def _best_results_in_batch(pieces: DataFrame) -> DataFrame:
    blocks_df = assemble_blocks(pieces).withColumnRenamed("line_no", "best_line_no")
    return best_per_search(blocks_df.withColumn("results", F.lit(1)))


def stream_tuning_best(
    spark: SparkSession, lines: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> Outcome:
    """Maintain the best result so far for each search, tolerating out-of-order and duplicate log lines.

    The state store buffers the fragments of incomplete results and keeps one bit per completed result. That bit
    filters out duplicates no matter how late they arrive, so no watermark is used.
    """
    fragments_df = extract_block_lines(
        read_stream(spark, lines, TABLE_SCHEMAS["tuning_log_lines"], pace)
    ).dropna(subset="line_no")
    by_segment = fragments_df.withColumn(
        "stretch", F.shiftright("line_no", _STRETCH_BITS)
    ).groupBy("log_id", "stretch")
    completed_df = by_segment.applyInPandasWithState(
        _emit_completed_blocks,
        f"{to_ddl(_FRAGMENT_COLUMNS)}, log_id bigint",
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    result_df = stream_to_table(
        completed_df, output, BEST_RESULTS, pace, _best_results_in_batch
    )
    return finish_job("Streamed tuning results", result_df, output=output)
