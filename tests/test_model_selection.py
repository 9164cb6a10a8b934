"""Test page-grouped cross-validation and tree count selection by validation loss against recomputed results."""

import math
from collections import Counter
from dataclasses import replace
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricesift.errors import InputError
from pricesift.jobs import search, training
from pricesift.models.base import LAYOUT
from pricesift.models.store import describe_model, load_model
from pricesift.models.tree_count import find_early_stopping_point
from pricesift.models.trees import (
    BUNDLE_SHARE_SETTING,
    BoostedClassifier,
    BoostingSettings,
    build_balanced_bundles,
)
from pricesift.models.validation import TopKAccuracy
from pricesift.operators.sampling import assign_page_folds
from pricesift.plans.inputs import table, table_path
from pricesift.session import create_small_df
from tests.helpers import collect_dicts, stored, write_table
from tests.test_models import SMALL_GRID, ranked_pages


def check_page_folds(scores_pdf: pd.DataFrame, data_dir: str, param_col: str) -> None:
    """Assert the invariants of out-of-fold scores, recomputing each fold's top-3 accuracy page by page."""
    source_pdf = pd.DataFrame(stored(data_dir, "training_rows"))[
        ["row_id", "value_clean", "price_user"]
    ]
    assert scores_pdf.groupby("raw_data_id").fold.nunique().max() == 1
    assert np.ptp(scores_pdf.groupby("fold").raw_data_id.nunique()) <= 1 and set(
        scores_pdf.fold
    ) == {0, 1, 2}
    for _, trial_pdf in scores_pdf.merge(source_pdf).groupby(param_col):
        assert sorted(trial_pdf.row_id) == sorted(
            source_pdf.row_id[np.isfinite(source_pdf.value_clean)]
        )
        for _, fold_pdf in trial_pdf.groupby("fold"):
            pages = ranked_pages(fold_pdf.to_dict("records"), "row_id").values()
            hits = sum(
                any(row["value_clean"] == page[0]["price_user"] for row in page[:3])
                for page in pages
            )
            assert set(fold_pdf.fold_top3) == {hits / len(pages)}
        assert list(set(trial_pdf.mean_top3)) == pytest.approx(
            [trial_pdf.groupby("fold").fold_top3.first().mean()]
        )
    assert list(scores_pdf.is_best) == list(
        scores_pdf[param_col]
        == scores_pdf.groupby(param_col).mean_top3.first().idxmax()
    )


def balanced_log_loss(scores_pdf: pd.DataFrame) -> float:
    true_class_proba = np.where(
        scores_pdf.match_with_user, scores_pdf.proba, 1 - scores_pdf.proba
    )
    return (
        pd.Series(-np.log(true_class_proba))
        .groupby(scores_pdf.match_with_user.values)
        .mean()
        .mean()
    )


@pytest.mark.parametrize("pages, folds", [(0, 3), (2, 3), (100, 3), (13, 5)])
def test_folds_are_grouped_by_page_and_balanced(spark, pages, folds):
    df = spark.range(pages**2).selectExpr("floor(sqrt(id)) AS raw_data_id")
    assignments = set(assign_page_folds(df, folds).collect())
    sizes = Counter(fold for _, fold in assignments)
    assert len(assignments) == pages and {sizes[fold] for fold in range(folds)} <= {
        pages // folds,
        pages // folds + 1,
    }
    assert set(assign_page_folds(df.repartition(3), folds).collect()) == assignments


def test_top_k_evaluator_ranks_by_page_and_can_be_saved(spark, tmp_path):
    rows = [
        (1, 1, 5.0, 0.9),
        (2, 1, 7.0, 0.9),
        (3, 2, 7.005, None),
        (4, 2, math.nan, 1.0),
    ]
    scored_df = create_small_df(
        spark,
        rows,
        "row_id bigint, raw_data_id bigint, value_clean double, proba double",
    )
    scored_df = scored_df.selectExpr("*", "7d AS price_user")
    TopKAccuracy(k=1, rule="strict").save(str(tmp_path / "saved"))
    assert (
        TopKAccuracy.load(str(tmp_path / "saved")).evaluate(scored_df)
        == TopKAccuracy().evaluate(scored_df)
        == 0.5
    )
    assert (
        TopKAccuracy(rule="strict").evaluate(scored_df),
        TopKAccuracy().evaluate(scored_df.limit(0)),
    ) == (1, 0)


def test_cross_validation_scores_every_row_out_of_fold(spark, small_data, tmp_path):
    scores_df, report = search.cross_validate_pages(
        spark, table_path(small_data, "training_rows"), tmp_path, SMALL_GRID
    )
    scores_pdf = pd.DataFrame(collect_dicts(scores_df))
    check_page_folds(scores_pdf, small_data, "params")
    assert describe_model(spark, tmp_path)["metrics"] == {
        "mean_top3": scores_pdf.mean_top3.max()
    }

    folds_df = assign_page_folds(
        LAYOUT.derive(table(spark, small_data, "training_rows"))
    )
    best_params = report["params"]
    held_out_df = folds_df.where("fold = 1")
    fold_pdf = scores_pdf[scores_pdf.is_best & (scores_pdf.fold == 1)]
    train_dfs = folds_df.where("fold != 1"), folds_df
    fold_model, full_model = (
        BoostedClassifier.fit(
            build_balanced_bundles(df), BoostingSettings(**best_params)
        )
        for df in train_dfs
    )
    expected_scores, refit_scores, saved_scores = (
        dict(model.score(held_out_df).select("row_id", "proba").collect())
        for model in (fold_model, full_model, load_model(spark, tmp_path))
    )
    assert dict(zip(fold_pdf.row_id, fold_pdf.proba)) == pytest.approx(expected_scores)
    assert saved_scores == pytest.approx(refit_scores) != expected_scores


def test_cross_validation_rejects_fewer_pages_than_folds(spark, small_data, tmp_path):
    rows = [
        row | {"raw_data_id": row["row_id"] % 2}
        for row in stored(small_data, "training_rows")
    ]
    with pytest.raises(InputError, match="a page for each"):
        search.cross_validate_pages(
            spark, write_table(tmp_path, "training_rows", rows), tmp_path, SMALL_GRID
        )


@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 4))
def test_early_stopping_triggers_when_patience_is_exhausted(losses, patience):
    improvement_flags = "".join(
        "+" if all(loss < previous for previous in losses[:i]) else "-"
        for i, loss in enumerate(losses)
    )
    flags_until_stop = "".join(improvement_flags.partition("-" * patience)[:2])
    assert find_early_stopping_point(losses, patience) == (
        flags_until_stop.rindex("+") + 1,
        len(flags_until_stop),
    )


def check_tree_curve(curve: pd.DataFrame, patience: int, max_trees: int) -> None:
    best_tree_count = curve.trees[curve.validation_loss.idxmin()]
    assert list(curve.trees) == list(
        range(1, min(best_tree_count + patience, max_trees) + 1)
    )
    assert list(curve.trees[curve.is_best]) == [best_tree_count]
    assert (
        max(
            len(list(run))
            for _, run in groupby(curve.validation_loss.cummin()[:best_tree_count])
        )
        <= patience
    )


@pytest.mark.parametrize(
    "settings",
    [
        BoostingSettings(learning_rate=0.6, trees=60),
        BoostingSettings(max_depth=2, trees=3),
    ],
)
def test_saved_model_reproduces_losses_at_best_tree_count(
    spark, small_data, tmp_path, settings
):
    scored_df, report = training.choose_tree_count(
        spark, table_path(small_data, "training_rows"), tmp_path, settings, 3
    )
    curve = pd.DataFrame(report["curve"])
    model = load_model(spark, tmp_path)
    check_tree_curve(curve, 3, settings.trees)
    assert len(curve) < 60
    (best,) = curve[curve.is_best].itertuples()
    assert model.ensemble.getNumTrees == best.trees and BoostingSettings(
        **model.params
    ) == replace(settings, trees=best.trees)

    splits = dict(
        list(
            pd.DataFrame(collect_dicts(model.score(scored_df.drop("proba")))).groupby(
                "split"
            )
        )
    )
    losses = [balanced_log_loss(splits[split]) for split in ("train", "validation")]
    assert losses == pytest.approx([best.train_loss, best.validation_loss], rel=1e-9)
    page_counts = {
        split: split_pdf.raw_data_id.nunique() for split, split_pdf in splits.items()
    }
    assert (
        report["validation_pages"]
        == page_counts["validation"]
        == math.ceil((page_counts["train"] + page_counts["validation"]) / 10)
    )
    assert report["accuracy"] == pytest.approx(
        ((splits["test"].proba > 0.5) == splits["test"].match_with_user).mean()
    )


def test_zero_bundle_share_disables_row_bundling(spark):
    columns = [f"0 AS {name}" for name in LAYOUT.columns]
    session = spark.newSession()
    session.conf.set(BUNDLE_SHARE_SETTING, "0")
    assert (
        build_balanced_bundles(
            session.range(40_000).selectExpr(*columns, "id % 2 AS match_with_user")
        ).count()
        == 40_000
    )
