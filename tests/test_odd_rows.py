"""Query edge cases: small synthetic tables with ties, missing and invalid values, and empty tables."""

import json
import math
import random
from datetime import UTC, datetime

import pytest

from pricesift.operators.shops import shop_encoding, with_shop_one_hot
from pricesift.operators.tuning_logs import format_result
from pricesift.plans import pages, scores, streams, trackers, training_data
from pricesift.plans.statements import render_sql
from pricesift.sources.tables import TABLE_SCHEMAS
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    make_line_rows,
    run_sql,
    write_table,
)

EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    2.675,
    19.99,
    20.0,
    20.005,
    -5.0,
    5e-05,
    3e9,
]


def make_result_lines(top3: float = 0.5, model: str = "mlp", **params) -> list[str]:
    return format_result(
        model, params, {"top3_accuracy": top3, "accuracy": 0.25, "f1_score": 0.125}
    ).split("\n")


def write_logs(data_dir, logs: dict[int, list[str]]) -> str:
    write_table(data_dir, "tuning_log_lines", make_line_rows("log_id", logs))
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    rng = random.Random(9)
    timestamps = [
        None,
        datetime(2025, 1, 1, tzinfo=UTC),
        datetime(2025, 2, 1, tzinfo=UTC),
    ]

    def make_rows(count: int, key: str = "unused", **choices) -> list[dict]:
        return [
            {key: n} | {name: rng.choice(values) for name, values in choices.items()}
            for n in range(count)
        ]

    training_rows = make_rows(
        900,
        "row_id",
        raw_data_id=[0] * 100 + list(range(200)),
        shop_id=[None, *range(8)],
        source=["html", "xhrs", "Old, SALE."],
        value_clean=EDGE_CASE_NUMBERS,
        match_with_user=[0, 0, 1],
        depth=[None, -1, 7, 999],
        tag=[None, "", "SPAN", " span", "ins", "b€ 5", "5$"],
        css_len=[None, -3, 0, 5000],
        has_currency=[None, 0, 1],
        price_user=EDGE_CASE_NUMBERS,
    )
    probas = [None, math.nan, math.inf, 0.0, -0.0, -0.5, 0.0005, 0.5, 1.0, 2.0]
    score_rows = [
        row
        for name in ("best", "Best", "knn")
        for row in make_rows(950, "row_id", model_name=[name], proba=probas)
    ]
    unmatched_scores = [{"row_id": -1, "model_name": "lonely", "proba": 1.0}]
    trials = make_rows(
        150,
        solver=["adam", "sgd", 3],
        learning_rate_init=[0, 0.1, 2e-07],
        top3=[0, 0.1, 0.2, 0.3],
    )
    logs = {
        log_id: [
            line for trial in trials[log_id::30] for line in make_result_lines(**trial)
        ]
        for log_id in range(30)
    }
    predictions = make_rows(
        240,
        raw_data_id=[None, *range(60)],
        url=[None, "", "http://a", "http://B/" + "🚚" * 120],
        price_user=[None, 0, -999, 2.67, "19,99 €", "n/a"],
        predicted_price=[None, 0, 2.675, 19.99, 20, "20"],
        top_candidates=[
            None,
            [],
            [[0, 1]],
            [[-0.001, 0.0005], [1, 0], [20, 0], [2.675, 0], [19.99, 0]],
        ],
    )
    runs = {
        run_id: [json.dumps(record) for record in predictions[start::3]]
        for start, run_id in enumerate("abc")
    }

    write_table(data_dir, "prediction_lines", make_line_rows("run_id", runs))
    write_table(data_dir, "training_rows", training_rows)
    write_table(
        data_dir, "candidate_scores", rng.choices(score_rows, k=2500) + unmatched_scores
    )
    write_table(
        data_dir, "shops", make_rows(7, "id", domain=[None, "", "a", "B", "🚚", "ｚ"])
    )
    write_table(
        data_dir, "trackers", make_rows(40, "id", target_price=EDGE_CASE_NUMBERS)
    )
    write_table(
        data_dir,
        "tracker_urls",
        make_rows(60, tracker_id=range(45), url=[None, "", "a", "A"]),
    )
    write_table(
        data_dir,
        "price_history",
        make_rows(
            150, tracker_id=range(5, 45), price=EDGE_CASE_NUMBERS, checked_at=timestamps
        ),
    )
    write_table(
        data_dir,
        "training_runs",
        make_rows(
            60,
            "entry_no",
            logged_at=timestamps[1:],
            f1_score=EDGE_CASE_NUMBERS,
            model_path="abcdefg",
        ),
    )
    return write_logs(data_dir, logs)


@pytest.fixture(scope="module")
def no_data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_top_candidates,
        training_data.basic_features,
        training_data.extended_features,
        training_data.price_features,
        training_data.encode_shops,
        training_data.feature_profile,
        training_data.inconsistent_page_prices,
        training_data.match_rule_comparison,
    ],
)
def test_query_matches_reference_sql_on_edge_cases(result_on, odd_data, query):
    assert_same_rows(
        result_on(odd_data), run_sql(odd_data, render_sql(query.__name__)), 1e-10
    )


def test_promotes_all_challengers_when_champion_is_missing(spark, odd_data):
    assert {
        row[1:]
        for row in scores.champion_challenger(spark, odd_data, "absent").collect()
    } == {(0, None, None, 0, True)}


def test_one_hot_encoding_is_all_zeros_for_unseen_shops(spark, odd_data):
    training_df, shops_df = (
        spark.read.parquet(f"{odd_data}/{name}.parquet")
        for name in ("training_rows", "shops")
    )
    encoding_df = shop_encoding(
        training_df.filter("shop_id IS DISTINCT FROM 3"), shops_df
    )
    shop_count = encoding_df.first().shop_count
    for row in with_shop_one_hot(
        training_df.select("shop_id").distinct(), encoding_df
    ).collect():
        assert list(row.shop_one_hot) == [
            row.shop_id != 3 and index == row.shop_index for index in range(shop_count)
        ]


def test_approx_quartiles_are_within_one_percent_rank_error(spark, data):
    estimates = collect_dicts(training_data.approx_feature_quartiles(spark, data))
    assert len(estimates) == 6
    for row in estimates:
        predicate = (
            f"isfinite({row['feature']}) AND match_with_user = {row['match_with_user']}"
        )
        values = [
            record["x"]
            for record in run_sql(
                data,
                f"SELECT {row['feature']} AS x FROM training_rows WHERE {predicate}",
            )
        ]
        assert (row["finite_count"], row["min_value"], row["max_value"]) == (
            len(values),
            min(values),
            max(values),
        )
        for quantile, estimate in (
            (0.25, row["p25"]),
            (0.5, row["p50"]),
            (0.75, row["p75"]),
        ):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
                values
            )
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.01
            ) * len(values)


def test_approx_distinct_counts_are_within_tolerance(spark, tmp_path):
    frequent = [
        {"url": f"https://big.test/{n % 30_000}", "fingerprint": str(n % 700)}
        for n in range(40_000)
    ]
    rare = [{"url": "https://small.test", "fingerprint": ""}, {"url": ""}, {}]
    write_table(
        tmp_path,
        "raw_data",
        [{"id": page_id, **page} for page_id, page in enumerate(frequent + rare)],
    )
    unknown_shop, big_shop, small_shop = sorted(
        pages.approx_shop_page_counts(spark, str(tmp_path)).collect()
    )
    assert (unknown_shop, small_shop) == (("", 2, 1, 0), ("small.test", 1, 1, 1))
    assert big_shop[1:] == pytest.approx((40_000, 30_000, 700), rel=0.03)
