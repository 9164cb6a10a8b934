"""Scoring limits Arrow batches of pages to a few megabytes, regardless of the caller's session configuration."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricesift.functions.evaluation import arrow_batch_udf
from pricesift.operators import candidates
from pricesift.operators.features import BASIC_FEATURES
from pricesift.plans import neighbours
from pricesift.plans.inputs import table
from pricesift.sources.tables import TABLE_SCHEMAS

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def large_pages(spark, tmp_path, configure, monkeypatch) -> str:
    """Return a data directory with 30 MB of synthetic pages in a single partition.

    Candidate extraction is patched so that each page's only price is the size of its Arrow batch in bytes.
    """

    def write(table_name: str, num_rows: int, **column_exprs: str) -> None:
        columns = (
            F.expr(column_exprs.get(name, "NULL")).cast(dtype).alias(name)
            for name, dtype in TABLE_SCHEMAS[table_name].items()
        )
        spark.range(0, num_rows, 1, 1).select(*columns).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )

    @arrow_batch_udf(candidates._CANDIDATES_TYPE)
    def report_batch_bytes(markup: pa.Array, responses: pa.Array) -> pa.Array:
        return original_find_candidates(
            pa.array([f"<b>{markup.nbytes}</b>"] * len(markup)), responses
        )

    original_find_candidates = candidates.find_candidates.__wrapped__
    monkeypatch.setattr(candidates, "find_candidates", report_batch_bytes)
    monkeypatch.setattr("pricesift.session._SMALLEST_SPLIT_BYTES", 0)
    configure({BATCH_BYTES_KEY: "64m"})
    write("raw_data", 300, id="id", content_html="repeat('word ', 20000)")
    write(
        "training_rows",
        3,
        row_id="id",
        match_with_user="1",
        **dict.fromkeys(BASIC_FEATURES, "1"),
    )
    return str(tmp_path)


def test_knn_prediction_limits_arrow_batch_size(spark, large_pages):
    predictions_df = neighbours.knn_predict_prices(spark, large_pages)
    batch_sizes = [row.predicted_price for row in predictions_df.collect()]
    assert len(batch_sizes) == 300 and max(batch_sizes) < 2**22
    assert (
        predictions_df.sparkSession is spark
        and spark.conf.get(BATCH_BYTES_KEY) == "64m"
    )
