"""Outputs stay consistent across job failures, restarts and replayed input."""

import csv
import json
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricesift.errors import InputError
from pricesift.jobs import datasets
from pricesift.plans.inputs import table_path
from pricesift.plans.statements import render_sql
from pricesift.sources import batch_table
from pricesift.sources.batch_table import BatchTable
from pricesift.sources.ledger import Ledger, publishing
from pricesift.sources.table_kinds import TableKind
from pricesift.sources.tables import read_csv, read_table
from tests.helpers import assert_same_rows, make_line_rows, run_sql, stored, write_table


def with_injected_failure(df):
    return df.filter(
        F.raise_error(F.lit("stopped on purpose")).isNull() & (F.rand() < 2)
    )


def test_failed_job_preserves_previous_version(spark, tmp_path):
    def publish(df) -> None:
        with publishing(spark, str(tmp_path), "20250101-000000") as output_dir:
            df.write.parquet(output_dir)

    publish(spark.range(1))
    with pytest.raises(PySparkException, match="on purpose"):
        publish(with_injected_failure(spark.range(2)))
    assert read_table(spark, str(tmp_path)).count() == 1
    publish(spark.range(3))
    assert read_table(spark, str(tmp_path)).count() == 3


def test_rejects_concurrent_commit(spark, tmp_path):
    first_writer = Ledger(spark, str(tmp_path))
    second_writer = Ledger(spark, str(tmp_path))
    first_writer.commit(owner=1)
    with pytest.raises(FileExistsError):
        second_writer.commit(owner=2)
    assert Ledger(spark, str(tmp_path)).state == {"owner": 1}


def totals(spark, location) -> BatchTable:
    kind = TableKind("totals", lambda df: df.groupBy("id").agg(F.sum("n").alias("n")))
    return BatchTable(
        spark, str(location), kind, StructType.fromDDL("id bigint, n bigint")
    )


def test_batches_apply_exactly_once_across_failures_and_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "PARTS_PER_GENERATION", 2)
    df = spark.range(10).selectExpr(
        "id % 2 AS id", "bigint(pow(10, id DIV 2)) AS n", "concat('b', id DIV 2) AS b"
    )
    batch_args = F.col("b"), [f"b{i}" for i in range(5)]
    assert totals(spark, tmp_path).read().isEmpty()

    totals(spark, tmp_path).apply(df, F.col("b"), ["b0", "b1", "b2"])
    with pytest.raises(PySparkException, match="on purpose"):
        totals(spark, tmp_path).apply(with_injected_failure(df), *batch_args)
    assert dict(totals(spark, tmp_path).read().collect()) == {0: 111, 1: 111}

    assert totals(spark, tmp_path).apply(df, *batch_args) == ["b3", "b4"]
    assert totals(spark, tmp_path).apply(df, *batch_args) == []
    result_df = totals(spark, tmp_path).read()
    assert dict(result_df.collect()) == {0: 11111, 1: 11111}
    assert len({Path(file).parent for file in result_df.inputFiles()}) == 2


def test_refresh_updates_deletes_and_retains_pages(spark, tmp_path):
    def make_page_json(page_id: int, price: str) -> str:
        return json.dumps(
            {"id": page_id, "price_user": price, "content_html": "<b>5</b><i>7</i>"}
        )

    def refresh(exports: dict) -> list:
        path = write_table(
            tmp_path,
            "export_lines",
            make_line_rows("export_id", exports),
            f"{len(exports)}.parquet",
        )
        df = datasets.refresh_training_set(
            spark, path, write_table(tmp_path, "shops", []), f"{tmp_path}/set"
        ).rows
        return sorted(
            df.select(
                "raw_data_id", "value_clean", "match_with_user", "export_id"
            ).collect()
        )

    initial = {
        "a": [make_page_json(1, "5"), make_page_json(2, "5"), make_page_json(3, "5")]
    }
    assert len(refresh(initial)) == 6
    updated = initial | {
        "b": [
            make_page_json(1, "5"),
            make_page_json(1, "7"),
            make_page_json(2, "sold out"),
        ]
    }
    assert (
        refresh(updated)
        == refresh(updated)
        == [(1, 5, 0, "b"), (1, 7, 1, "b"), (3, 5, 1, "a"), (3, 7, 0, "a")]
    )


def test_parquet_csv_and_quarantine_outputs_are_complete(spark, data, tmp_path):
    input_paths = table_path(data, "export_lines"), table_path(data, "shops")
    df, report = datasets.build_training_set_from_exports(
        spark, *input_paths, str(tmp_path)
    )
    assert report["rows_written"] == df.count()
    assert_same_rows(read_csv(spark, df.schema, f"{report['folder']}/csv"), df)
    assert_same_rows(
        spark.read.parquet(f"{report['folder']}/quarantine").drop("line"),
        run_sql(
            data,
            f"SELECT export_id, line_no, status FROM ({render_sql('load_page_exports')}) WHERE status <> 'ok'",
        ),
    )


def test_missing_page_columns_raise_input_error(spark, small_data, tmp_path):
    shops_path = table_path(small_data, "shops")
    with pytest.raises(InputError, match="lacks url, content_html, xhrs, price_user"):
        datasets.build_training_set(spark, shops_path, shops_path, str(tmp_path))
