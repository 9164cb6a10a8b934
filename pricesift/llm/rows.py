"""Apply per-text or per-row Python functions to a DataFrame in batches of bounded byte size."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from pricesift.session import new_scratch_path

BLOCK_SIZE = 2**21


def utf8_bytes(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty.

    ``bytes.split`` and ``bytes.lower`` are ASCII-only, which matches how this package tokenizes and lowercases text.
    """
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).cast("binary")


def block_bounds(
    sizes: np.ndarray, block_size: int = BLOCK_SIZE
) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges whose total size, excluding the last row, fits within ``block_size``."""
    block_ids = (np.cumsum(sizes) - sizes) // block_size
    return pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(sizes)]
    )


def blocks(
    batches: Iterable[pa.Array], block_size: int = BLOCK_SIZE
) -> Iterator[pa.Array]:
    """Split text or list arrays into slices of about ``block_size`` bytes or elements."""
    for batch in batches:
        sizes = (
            pc.list_value_length(batch)
            if pa.types.is_list(batch.type)
            else pc.binary_length(batch)
        )
        for start, end in block_bounds(sizes.fill_null(0).to_numpy(), block_size):
            yield batch[start:end]


def append_text_features(
    df: DataFrame, col_name: str, schema: str, extract: Callable[[bytes], tuple]
) -> DataFrame:
    """Append the columns in ``schema``, computed by applying ``extract`` to the bytes of ``col_name``.

    Only that column is sent to Python, and downstream filters on the new columns do not re-evaluate the UDF.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in blocks(batches):
            yield pa.array([extract(text) for text in texts.to_pylist()], arrow_type)

    return df.drop(*output_schema.names).select(
        "*",
        F.inline(
            F.array(F.arrow_udf(extract_features, output_schema)(utf8_bytes(col_name)))
        ),
    )


def map_rows(
    df: DataFrame, convert: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Map an iterator of rows to rows of ``schema`` with ``convert``, flushing output past ``BLOCK_SIZE`` bytes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in convert(
            record.as_py() for batch in batches for record in batch.to_struct_array()
        ):
            buffer.append(row)
            buffered_bytes += sum(map(sys.getsizeof, row.values()))
            if buffered_bytes > BLOCK_SIZE:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(convert_batches, schema)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Stage ``df`` as Parquet in shared storage. Unlike a checkpoint, this gives size statistics and column pruning."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
