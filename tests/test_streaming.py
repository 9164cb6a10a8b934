"""Streaming jobs neither lose nor duplicate records when they fail just before or after a commit."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from pricesift.operators.tuning_logs import METRICS, format_result
from pricesift.plans import candidates, streams
from pricesift.plans.inputs import table_path
from pricesift.plans.statements import render_sql
from pricesift.sources import row_lookup
from pricesift.sources.batch_table import BatchTable
from pricesift.sources.tables import read_table
from pricesift.streaming.logs import stream_tuning_best
from pricesift.streaming.pages import stream_coverage, stream_training_rows
from pricesift.streaming.runner import TriggerConfig
from pricesift.streaming.scores import stream_top_candidates
from tests.helpers import assert_same_rows, make_line_rows, run_sql, stored, write_table


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    """Run a job on shuffled rows, injecting failures before and after a commit and backdating the last file by years."""
    original_apply = BatchTable.apply_micro_batch
    pending_failures = {1: "after", 2: "before"}

    def apply_with_failures(table, batch_df, batch_id):
        failure_point = pending_failures.pop(batch_id, None)
        if failure_point != "before":
            original_apply(table, batch_df, batch_id)
        if failure_point:
            raise RuntimeError("stopped on purpose")

    def run(job, table: str, rows: list[dict], *static_table_paths: str):
        def run_stream():
            return job(
                spark,
                f"{tmp_path}/in",
                *static_table_paths,
                f"{tmp_path}/out",
                TriggerConfig(files_per_batch=1),
            ).rows

        random.Random(10).shuffle(rows)
        for file_index in range(3):
            write_table(
                tmp_path / "in", table, rows[file_index::4], f"{file_index}.parquet"
            )
        while pending_failures:
            with pytest.raises(StreamingQueryException, match="on purpose"):
                run_stream()
        run_stream()
        os.utime(
            write_table(tmp_path / "in", table, rows[3::4], "late.parquet"), (1e9, 1e9)
        )
        return run_stream()

    monkeypatch.setattr(BatchTable, "apply_micro_batch", apply_with_failures)
    return run


def test_training_rows(spark, small_data, run_with_stops):
    actual_df = run_with_stops(
        stream_training_rows,
        "raw_data",
        stored(small_data, "raw_data"),
        table_path(small_data, "shops"),
    )
    assert_same_rows(actual_df, candidates.build_training_set(spark, small_data))


def test_coverage(spark, small_data, run_with_stops):
    actual_df = run_with_stops(
        stream_coverage, "raw_data", stored(small_data, "raw_data")
    )
    assert_same_rows(actual_df, streams.stream_daily_coverage(spark, small_data))


def test_top_candidates_with_duplicate_scores(small_data, run_with_stops):
    scores = stored(small_data, "candidate_scores") * 2
    actual_df = run_with_stops(
        stream_top_candidates,
        "candidate_scores",
        scores,
        table_path(small_data, "training_rows"),
    )
    assert_same_rows(
        actual_df, run_sql(small_data, render_sql("stream_top_candidates"))
    )


def test_tuning_results_with_duplicate_lines(small_data, run_with_stops):
    actual_df = run_with_stops(
        stream_tuning_best,
        "tuning_log_lines",
        stored(small_data, "tuning_log_lines") * 2,
    )
    assert_same_rows(actual_df, run_sql(small_data, render_sql("stream_tuning_best")))


def test_completed_result_text_is_evicted_from_state(spark, tmp_path):
    finished_lines, unfinished_lines = (
        format_result(name, {}, dict.fromkeys(METRICS, 0.5)).split("\n")
        for name in "ab"
    )
    write_table(
        tmp_path / "in",
        "tuning_log_lines",
        make_line_rows("log_id", {1: finished_lines * 200 + unfinished_lines[:1]}),
    )
    assert (
        stream_tuning_best(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        .rows.first()
        .results
        == 200
    )
    [state] = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/out/_checkpoint")
        .select("value.groupState.*")
        .collect()
    )
    assert int.from_bytes(state.finished).bit_count() == 200
    assert [fragment.header for fragment in state.waiting] == unfinished_lines[:1]


def test_lookup_prunes_buckets_for_small_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(row_lookup, "ROWS_PER_BUCKET", 2000)
    source_df = spark.range(20_000).toDF("row_id")
    batch_df = source_df.filter("row_id IN (3, 19990)")
    row_lookup.RowLookup(source_df, "version 1", str(tmp_path))
    # The second instance reuses the materialized lookup without rereading the source.
    lookup = row_lookup.RowLookup(source_df.limit(0), "version 1", str(tmp_path))
    pruned_df = lookup.covering(batch_df)
    assert pruned_df.join(batch_df, "row_id").count() == 2
    assert (
        pruned_df.selectExpr("input_file_name()").distinct().count()
        <= 2
        < len(list(tmp_path.rglob("*.parquet")))
    )
    assert lookup.covering(batch_df.limit(0)).isEmpty()


def wait_until(condition, timeout_seconds: float = 60) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_running_stream_ingests_new_files(spark, tmp_path):
    def add_input_file(page_id: int) -> None:
        page = {"id": page_id, "created_at": datetime(2025, 1, 1, tzinfo=UTC)}
        os.link(
            write_table(tmp_path, "raw_data", [page], f"{page_id}.parquet"),
            tmp_path / "in" / f"{page_id}.parquet",
        )

    (tmp_path / "in").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_coverage,
            spark,
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            TriggerConfig(every_seconds=1),
        )
        wait_until(lambda: spark.streams.active)
        (query,) = spark.streams.active
        try:
            for page_count in (1, 2):
                add_input_file(page_count)
                wait_until(
                    lambda count=page_count: sum(
                        progress.numInputRows for progress in query.recentProgress
                    )
                    >= count
                )
                assert (
                    read_table(spark, f"{tmp_path}/out").first().page_count
                    == page_count
                )
        finally:
            query.stop()
        assert future.result().rows.first().page_count == 2
