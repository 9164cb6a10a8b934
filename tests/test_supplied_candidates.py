"""Tests for scoring caller-supplied candidates with a classifier packaged with its feature preprocessing."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pricesift.jobs import training
from pricesift.models.scoring import PageScorer
from pricesift.models.store import load_model
from pricesift.plans.inputs import load_candidate_pages, table_path
from tests.helpers import assert_same_rows, stored, write_table
from tests.test_models import SMALL_BOOSTING_CONFIG, ranked_pages


def check_candidate_ranks(
    actual_pdf: pd.DataFrame, input_rows: list[dict]
) -> pd.DataFrame:
    """Assert all rows are present and ranks match a per-page sort. Return the valid rows with their input columns."""
    merged_pdf = actual_pdf.merge(
        pd.DataFrame(input_rows).drop(columns="raw_data_id")
    ).fillna({"raw_data_id": -1})
    assert len(merged_pdf) == len(actual_pdf) == len(input_rows)
    assert (
        list(merged_pdf.proba.notna())
        == list(merged_pdf.place.notna())
        == list(np.isfinite(merged_pdf.value_clean))
    )
    pages = ranked_pages(
        merged_pdf[merged_pdf.proba.notna()].to_dict("records"), "row_id"
    )
    assert all(
        [row["place"] for row in page] == list(range(1, len(page) + 1))
        for page in pages.values()
    )
    expected_prices = {
        page_id: page[0]["value_clean"] for page_id, page in pages.items()
    }
    assert merged_pdf.predicted_price.equals(
        merged_pdf.raw_data_id.map(expected_prices)
    )
    return merged_pdf[merged_pdf.proba.notna()]


@pytest.fixture(scope="module")
def saved(spark, small_data, tmp_path_factory) -> dict:
    trees_dir, packaged_dir = map(tmp_path_factory.mktemp, ("trees", "packaged"))
    training.train_boosted_classifier(
        spark, table_path(small_data, "training_rows"), trees_dir, SMALL_BOOSTING_CONFIG
    )
    return training.package_classifier(spark, trees_dir, packaged_dir).report | {
        "trees": trees_dir
    }


@pytest.fixture(scope="module")
def supplied(small_data) -> list[dict]:
    """Return the training rows with a third skewed to one page, plus invalid, mostly null and null-page-id rows."""
    rows = [
        row | ({} if row["row_id"] % 3 else {"raw_data_id": -7})
        for row in stored(small_data, "training_rows")
    ]
    edge_cases = [
        (-2, None),
        (-2, math.nan),
        (-3, -math.inf),
        (-3, 5.0),
        (None, 1.0),
        (None, 2.0),
    ]
    return rows + [
        {"row_id": -i, "raw_data_id": page_id, "value_clean": value}
        for i, (page_id, value) in enumerate(edge_cases, 1)
    ]


def test_native_spark_pipeline_matches_library_scores_on_raw_rows(
    spark, saved, supplied, tmp_path
):
    candidates_df = spark.read.parquet(write_table(tmp_path, "training_rows", supplied))
    expected = dict(
        load_model(spark, saved["trees"])
        .score_candidates(candidates_df)
        .select("row_id", "proba")
        .collect()
    )

    pipeline = PipelineModel.load(saved["pipeline"])
    assert all(
        type(stage).__module__.startswith("pyspark.ml.") for stage in pipeline.stages
    )
    conflicting_cols = (
        F.lit("clash").alias(name)
        for name in ("features", "probability", "prediction", "tag_is_span")
    )
    input_df = candidates_df.select(
        *conflicting_cols,
        "tag",
        F.col("depth").cast("string"),
        "css_len",
        "value_clean",
        "source",
        "row_id"
    )
    scored_df = pipeline.transform(input_df)
    assert scored_df.dtypes == [*input_df.dtypes, ("proba", "double")]
    null_scores = dict.fromkeys(row["row_id"] for row in supplied)
    assert dict(scored_df.select("row_id", "proba").collect()) == null_scores | expected


def test_packaged_model_matches_original_page_scores(spark, saved, small_data):
    pages_df = load_candidate_pages(spark, small_data, "url")
    scored_dfs = (
        PageScorer(spark, saved[key]).score(pages_df) for key in ("model", "trees")
    )
    assert_same_rows(
        *(
            scored_df.select("raw_data_id", "cand_ord", "proba")
            for scored_df in scored_dfs
        )
    )
