"""Training sets from any source are read with unique row ids and the declared schema."""

import math

import pandas as pd
import pytest

from pricesift.jobs import datasets
from pricesift.plans.inputs import table_path
from pricesift.session import create_small_df
from pricesift.sources.tables import TABLE_SCHEMAS
from pricesift.sources.training_sets import read_training_set, with_row_ids


@pytest.mark.parametrize("page_ids", [(-3, 0, 9), (-(2**63), 0, 2**63 - 1)])
def test_row_ids_are_unique_and_ordered_by_page_and_candidate(spark, page_ids):
    keys = [(page_id, cand_ord) for page_id in page_ids for cand_ord in (1, 2, 7)]
    rows = (
        with_row_ids(
            create_small_df(spark, keys[::-1], "raw_data_id bigint, cand_ord int")
        )
        .orderBy("row_id")
        .collect()
    )
    assert [row[:2] for row in rows] == keys
    assert len({row.row_id for row in rows}) == len(keys)


@pytest.mark.parametrize(
    "job", [datasets.build_training_set_from_exports, datasets.refresh_training_set]
)
def test_training_sets_from_exports_load_with_unique_row_ids(
    spark, small_data, tmp_path, job
):
    training_df = job(
        spark,
        table_path(small_data, "export_lines"),
        table_path(small_data, "shops"),
        str(tmp_path),
    ).rows
    assert (
        read_training_set(spark, str(tmp_path)).select("row_id").distinct().count()
        == training_df.count()
        > 0
    )


def test_pandas_training_set_is_cast_to_schema(spark, tmp_path):
    constant_cols = {
        "raw_data_id": 1,
        "source": "html",
        "tag": "b",
        "css_len": 0,
        "has_currency": 1,
        "price_user": 5,
    }
    cols_to_cast = {
        "shop_id": [1.0, math.nan],
        "value_clean": ["5", "n/a"],
        "match_with_user": [True, False],
        "depth": [3, 4],
    }
    pd.DataFrame(constant_cols | cols_to_cast).to_parquet(tmp_path / "set.parquet")
    training_df = read_training_set(spark, f"{tmp_path}/set.parquet")
    assert dict(training_df.dtypes) == TABLE_SCHEMAS["training_rows"]
    assert training_df.orderBy("row_id").select(*cols_to_cast).collect() == [
        (1, 5.0, 1, 3),
        (None, None, 0, 4),
    ]
