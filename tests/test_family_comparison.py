"""Model family comparison scores each distinct test layout once but computes metrics over all rows."""

import pytest

from pricesift.jobs import search, training
from pricesift.models.assessment import evaluate_scores
from pricesift.models.base import LAYOUT, Model
from pricesift.models.network import NetworkSettings
from pricesift.models.trees import BoostingSettings
from pricesift.operators.sampling import TEST, part


def test_deduplicated_scoring_matches_per_row_metrics(spark, tmp_path, monkeypatch):
    def score_spy(model, df):
        score_calls[model.kind] = model, df.count()
        return original_score(model, df)

    # Synthetic pages with ten candidates each, across five layouts. One layout has a null depth.
    training_set = str(tmp_path / "rows")
    spark.range(500).selectExpr(
        "id AS row_id",
        "id DIV 10 AS raw_data_id",
        "1L AS shop_id",
        "'html' AS source",
        "double(id % 10) AS value_clean",
        "int(id % 10 = id DIV 10 % 3) AS match_with_user",
        "int(nullif(id % 5, 0)) AS depth",
        "'span' AS tag",
        "4 AS css_len",
        "0 AS has_currency",
        "double(id DIV 10 % 3) AS price_user",
    ).write.parquet(training_set)
    score_calls, original_score = {}, Model.score
    monkeypatch.setattr(Model, "score", score_spy)
    settings = (
        BoostingSettings(trees=2, max_depth=2),
        NetworkSettings(hidden=(4,), max_passes=1),
        3,
        2,
    )
    report = search.compare_families(
        spark, training_set, str(tmp_path / "models"), *settings
    ).report

    assert [row_count for _, row_count in score_calls.values()] == [5, 5, 5]
    test_df = part(training.load_train_test_split(spark, training_set, LAYOUT), TEST)
    for family, (model, _) in score_calls.items():
        expected = evaluate_scores(original_score(model, test_df), "exact")
        assert expected["test_rows"] == 100
        assert {name: report[family][name] for name in expected} == pytest.approx(
            expected, rel=1e-12
        )
