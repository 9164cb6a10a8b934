"""Check sampling with replacement against the multinomial distribution and bootstrap intervals against the binomial."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.jobs import datasets
from pricesift.operators import resampling
from pricesift.operators.resampling import BootstrapSettings, with_draw_counts
from pricesift.operators.uncertainty import accuracy_intervals, lead_intervals
from pricesift.plans import scores
from pricesift.plans.inputs import table_path
from pricesift.plans.statements import render_sql
from pricesift.session import create_small_df
from tests.brute_force import select_fields
from tests.helpers import assert_same_rows, collect_dicts, run_sql, stored


def binomial_quantile(trials: int, p: float, quantile: float) -> float:
    pmf = (
        math.comb(trials, hits) * p**hits * (1 - p) ** (trials - hits)
        for hits in range(trials + 1)
    )
    return sum(cdf < quantile for cdf in accumulate(pmf)) / trials


def make_hits_df(spark, **models: list[int]):
    rows = [
        (name, page, hit)
        for name, hits in models.items()
        for page, hit in enumerate(hits)
        if hit is not None
    ]
    return create_small_df(
        spark, rows, "model_name string, raw_data_id bigint, hit int"
    )


def test_deep_tree_sampling_is_multinomial_and_independent_of_partitioning(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(resampling, "BRANCHES", 4)
    rows = [
        *((None, unit, 1 + unit % 5) for unit in range(60)),
        ("lone", 0, 7),
        ("weightless", 0, 0),
    ]
    units_df = create_small_df(spark, rows, "shop string, unit int, weight int")
    actual = collect_dicts(with_draw_counts(units_df, ["shop"], 4000))
    assert_same_rows(
        with_draw_counts(
            units_df.orderBy(F.desc("unit")).repartition(5), ["shop"], 4000
        ),
        actual,
    )

    assert [set(row["drawn"]) for row in actual if row["shop"]] == [{7}]
    draw_counts, weights = (
        np.array([row[name] for row in actual if not row["shop"]])
        for name in ("drawn", "weight")
    )
    assert set(draw_counts.sum(axis=0)) == {180}
    covariance = np.diag(weights) - np.outer(weights, weights) / 180
    assert np.abs((draw_counts.mean(axis=1) - weights) / np.sqrt(weights)).max() < 0.07
    assert (
        np.abs(
            (np.cov(draw_counts) - covariance) / np.sqrt(np.outer(weights, weights))
        ).max()
        < 0.11
    )


def test_sampling_varies_by_seed_and_supports_large_draw_counts(spark):
    df = create_small_df(spark, [(0, 1), (1, 3)], "unit int, weight int")
    first, second = (
        dict(with_draw_counts(df, draws=10**12, seed=seed).drop("weight").collect())
        for seed in (1, 2)
    )
    assert first != second and first[0][0] + first[1][0] == 10**12
    assert first[0][0] == pytest.approx(10**12 / 4, rel=1e-4)


def test_bootstrap_intervals_match_binomial_quantiles(spark, data):
    actual = collect_dicts(scores.bootstrap_top3_accuracy(spark, data))
    expected = [
        row
        for row in run_sql(data, render_sql("top_k_accuracy"))
        if (row["match_rule"], row["k"]) == ("exact", 3)
    ]
    fields = "model_name", "page_count", "hits", "accuracy"
    assert_same_rows(
        [select_fields(row, *fields) for row in actual],
        [select_fields(row, *fields) for row in expected],
    )
    for row in actual:
        page_count, accuracy = row["page_count"], row["accuracy"]
        std_error = math.sqrt(accuracy * (1 - accuracy) / page_count)
        assert row["std_error"] == pytest.approx(std_error, rel=0.1)
        bounds = [
            binomial_quantile(page_count, accuracy, quantile)
            for quantile in (0.025, 0.975)
        ]
        assert [row["interval_low"], row["interval_high"]] == pytest.approx(
            bounds, abs=std_error / 2 + 1 / page_count
        )


def test_constant_outcomes_give_zero_width_intervals(spark):
    intervals_df = accuracy_intervals(make_hits_df(spark, always=[1] * 9, once=[0]))
    assert sorted(intervals_df.collect()) == [
        ("always", 9, 9, 1, 1, 1, 0),
        ("once", 1, 0, 0, 0, 0, 0),
    ]


def test_paired_bootstrap_detects_improvement_missed_by_unpaired_intervals(spark):
    best = [1, 0] * 200
    hits_df = make_hits_df(
        spark,
        best=best,
        better=[1] * 20 + best[20:],
        other=best[::-1],
        apart=[None] * 400 + [1],
    )
    intervals = {
        row["model_name"]: row for row in collect_dicts(lead_intervals(hits_df, "best"))
    }
    actual = {
        name: (row["shared_pages"], row["more_hits"], row["is_clear"])
        for name, row in intervals.items()
    }
    assert actual == {"better": (400, 10, True), "other": (400, 0, False)}
    assert intervals["better"]["std_error"] == pytest.approx(
        math.sqrt(0.025 * 0.975 / 400), rel=0.1
    )
    assert intervals["other"]["std_error"] == pytest.approx(math.sqrt(1 / 400), rel=0.1)


def test_bootstrap_settings_compute_endpoint_rank_and_reject_single_resample():
    assert [
        BootstrapSettings().end_rank,
        BootstrapSettings(200, 0.9).end_rank,
        BootstrapSettings(10).end_rank,
    ] == [25, 10, 1]
    with pytest.raises(InputError):
        BootstrapSettings(resamples=1)


def test_oversampling_with_independent_draws_balances_classes(
    spark, small_data, tmp_path
):
    rows = collect_dicts(
        datasets.oversample(
            spark, table_path(small_data, "training_rows"), tmp_path, independent=True
        ).rows
    )
    copy_counts = [
        Counter(row["row_id"] for row in rows if row["match_with_user"] == label)
        for label in (0, 1)
    ]
    assert copy_counts[0].total() == copy_counts[1].total() == len(copy_counts[0])
    assert len(copy_counts[0]) + len(copy_counts[1]) == len(
        stored(small_data, "training_rows")
    )
    extra_copies = np.array(list(copy_counts[1].values())) - 1
    assert extra_copies.var() == pytest.approx(extra_copies.mean(), rel=0.4)
