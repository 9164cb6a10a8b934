"""Tests for the factorisation machine: scoring formula, feature interactions and unseen shops."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from pricesift.errors import InputError
from pricesift.jobs import training
from pricesift.jobs.outcome import observe_row_count
from pricesift.models import interactions
from pricesift.models.interactions import FactorisationSettings, PenaltyGrid
from pricesift.models.scoring import PageScorer
from pricesift.models.store import load_model
from pricesift.operators.sampling import split_shops_and_pages
from tests.helpers import collect_dicts, write_table


def check_shop_split(pdf: pd.DataFrame) -> None:
    assert (
        pdf.groupby("raw_data_id").split.nunique().max() == 1
        and pdf.proba.between(0, 1).all()
    )
    unseen = pdf[pdf.split == "unseen"]
    others = pdf[pdf.split != "unseen"]
    assert unseen.domain.notna().all() and not set(unseen.domain) & set(others.domain)
    assert unseen.domain.nunique() == math.ceil(pdf.domain.nunique() / 5)
    assert others[others.split == "test"].raw_data_id.nunique() == math.ceil(
        others.raw_data_id.nunique() / 5
    )


def write_shops_with_opposite_tags(
    data_dir, url_template: str = "https://shop{}.example/"
) -> str:
    """Write pages with the price in a span for even shops and a div for odd ones, so the tag alone is not predictive."""
    markup = {"content_html": "<span>10</span><div>20</div>"}
    url_prices = [
        (url_template.format(i % 11), ["10", "20"][i % 11 % 2]) for i in range(110)
    ] + [(None, "10"), (None, "20")]
    pages = [
        {"id": i, "url": url, "price_user": price} | markup
        for i, (url, price) in enumerate(url_prices)
    ]
    return write_table(data_dir, "raw_data", pages)


def brute_force_fm_probability(
    model, row: dict, one_hot: list, weights: np.ndarray, factors: np.ndarray
) -> float:
    features = row | {
        "depth": math.log(row["depth"] + 2) / 2,
        "css_len": math.log(row["css_len"] + 1) / 3,
    }
    inputs = np.array([*map(features.get, model.features.columns), *one_hot])
    interaction_term = sum(
        left @ right for left, right in combinations(factors * inputs[:, None], 2)
    )
    return 1 / (
        1 + math.exp(-model.machine.intercept - weights @ inputs - interaction_term)
    )


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory) -> tuple[pd.DataFrame, dict]:
    data_dir = tmp_path_factory.mktemp("interactions")
    pages_path = write_shops_with_opposite_tags(data_dir)
    df, report = training.train_shop_interactions(
        spark, pages_path, data_dir / "models", FactorisationSettings(passes=30)
    )
    return pd.DataFrame(collect_dicts(df)), report | {"pages": pages_path}


def test_learns_known_shop_effects_and_scores_unknown_shops_identically(spark, trained):
    pdf, report = trained
    check_shop_split(pdf)
    is_known = pdf.domain.isin(pdf.domain[pdf.split == "train"].dropna())
    assert ((pdf.proba > 0.5) == pdf.match_with_user)[is_known].all()
    assert pdf[~is_known].groupby("cand_ord").proba.nunique().tolist() == [1, 1]
    for split in ("test", "unseen"):
        assert (
            report[split]["accuracy"]
            == ((pdf.proba > 0.5) == pdf.match_with_user)[pdf.split == split].mean()
        )

    effects = (
        spark.read.parquet(f"{report['model']}/shop_effects")
        .where("sign = 'tag_is_span'")
        .collect()
    )
    assert {row.domain: row.effect > 0 for row in effects} == {
        d: int(d[4:-8]) % 2 == 0 for d in pdf.domain[is_known]
    }


def test_split_input_supports_column_pruning(spark, tmp_path, monkeypatch, capsys):
    def explain_and_split(df):
        df.select("domain").explain()
        return split_shops_and_pages(df)

    monkeypatch.setattr(training, "split_shops_and_pages", explain_and_split)
    training.train_shop_interactions(
        spark,
        write_shops_with_opposite_tags(tmp_path),
        tmp_path / "models",
        FactorisationSettings(passes=1),
    )
    assert "ReadSchema: struct<domain:string>" in capsys.readouterr().out


def test_saved_model_matches_brute_force_pairwise_formula(spark, trained):
    pdf, report = trained
    model = load_model(spark, report["model"])
    domains = [row.domain for row in model.domains.orderBy("shop_index").collect()]
    weights = model.machine.linear.toArray()
    factors = model.machine.factors.toArray()
    assert domains == sorted(set(pdf.domain[pdf.split == "train"].dropna()))
    assert factors.shape == (11 + len(domains), 16)

    pages_df = (
        spark.read.parquet(report["pages"])
        .withColumnRenamed("id", "raw_data_id")
        .where("raw_data_id > 95")
    )
    for row in collect_dicts(PageScorer(spark, report["model"]).score(pages_df)):
        one_hot = [row["domain"] == domain for domain in domains]
        assert row["proba"] == pytest.approx(
            brute_force_fm_probability(model, row, one_hot, weights, factors)
        )


def test_trains_on_pages_without_domains_after_an_observation(spark, tmp_path):
    observe_row_count(spark.range(1))[0].collect()
    pages_path = write_shops_with_opposite_tags(tmp_path, "no url {}")
    df, report = training.train_shop_interactions(
        spark, pages_path, tmp_path / "models", FactorisationSettings(passes=2)
    )
    check_shop_split(pd.DataFrame(collect_dicts(df)))
    assert report["unseen"]["test_rows"] == 0


def test_add_shops_learns_new_shops_without_changing_other_scores(
    spark, trained, tmp_path
):
    (base_pdf, base_report), grid = trained, PenaltyGrid([1.0, 10_000.0])
    df, report = training.add_shops(
        spark, base_report["model"], base_report["pages"], tmp_path / "models", grid
    )
    pdf = pd.DataFrame(collect_dicts(df))
    known_domains = set(base_pdf.domain[base_pdf.split == "train"].dropna())
    assert (
        set(pdf.domain) == set(base_pdf.domain.dropna()) - known_domains
        and report["added_shops"] == pdf.domain.nunique()
    )
    assert ((pdf.proba > 0.5) == pdf.match_with_user).all() and (
        pdf.split == "test"
    ).any()
    assert (
        report["after"]["log_loss"] < report["before"]["log_loss"] / 2
        and report["penalty"] == 1.0
    )
    effects = (
        spark.read.parquet(f"{report['model']}/shop_effects")
        .where("sign = 'tag_is_span'")
        .collect()
    )
    assert {row.domain for row in effects} == set(base_pdf.domain.dropna())

    model = load_model(spark, report["model"])
    base_probas = base_pdf.set_index(["raw_data_id", "cand_ord"]).proba
    added_shops = {shop.domain: shop for shop in model.added.collect()}
    weights = model.machine.linear.toArray()[:11]
    factors = model.machine.factors.toArray()[:11]
    pages_df = spark.read.parquet(base_report["pages"]).withColumnRenamed(
        "id", "raw_data_id"
    )
    for row in collect_dicts(PageScorer(spark, report["model"]).score(pages_df)):
        if shop := added_shops.get(row["domain"]):
            shop_params = np.append(weights, shop.weight), np.vstack(
                [factors, shop.factors]
            )
            assert row["proba"] == pytest.approx(
                brute_force_fm_probability(model, row, [1], *shop_params)
            )
        else:
            assert row["proba"] == base_probas[row["raw_data_id"], row["cand_ord"]]


def test_domains_over_broadcast_limit_are_learned_in_separate_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(interactions, "MOST_PARAMETER_BYTES", 6 * 17 * 8)
    pages_path = write_shops_with_opposite_tags(tmp_path)
    settings = FactorisationSettings(passes=30)
    df, report = training.train_shop_interactions(
        spark, pages_path, tmp_path / "models", settings
    )
    pdf = pd.DataFrame(collect_dicts(df))
    model = load_model(spark, report["model"])
    known_domains = set(pdf.domain[pdf.split == "train"].dropna())
    assert (model.machine.numFeatures, model.added.count()) == (
        11 + 6,
        len(known_domains) - 6,
    ) and len(known_domains) > 6
    assert ((pdf.proba > 0.5) == pdf.match_with_user)[
        pdf.domain.isin(known_domains)
    ].all()


def test_training_rejects_empty_input(spark, tmp_path):
    with pytest.raises(InputError, match="no rows"):
        training.train_shop_interactions(
            spark, write_table(tmp_path, "raw_data", []), tmp_path / "models"
        )
