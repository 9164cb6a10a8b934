"""Small test cases with hand-computed expected rows."""

import json
import math
from datetime import UTC, datetime

import pytest

from pricesift.plans import pages, scores, trackers
from tests.helpers import collect_dicts, write_table


def values(df) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df.orderBy(*df.columns[:3]))]


def block(model: str, params: str, top3: float) -> list[str]:
    return [
        f"✅ Model: {model}, Params: {params}",
        f"▶ Top-3 Accuracy: {top3}",
        "▶ Accuracy: 0.5",
        "▶ F1 Score: 0.5",
    ]


def test_product_options(spark, tmp_path):
    options = [
        ("Color", "red"),
        ("COLOR", "blue"),
        ("size", None),
        ("Größe", "L"),
        (None, "x"),
        (" farbe", "rot"),
    ]
    option_structs = [
        None,
        *({"name": name, "value": value} for name, value in options),
    ]
    write_table(
        tmp_path, "raw_data", [{"id": 1, "product_options": option_structs}, {"id": 2}]
    )
    assert values(pages.product_option_columns(spark, tmp_path)) == [
        (1, "blue", None, "", None, ["", " farbe", "größe"]),
        (2, None, None, None, None, []),
    ]


def test_tracker_summary(spark, tmp_path):
    earlier_ts, later_ts = (datetime(2025, 1, day, tzinfo=UTC) for day in (1, 2))
    price_checks = [
        (4.0, earlier_ts),
        (4.0, earlier_ts),
        (12.0, later_ts),
        (10.0, later_ts),
        (1.0, None),
        (math.nan, later_ts),
        (None, later_ts),
    ]
    write_table(
        tmp_path,
        "trackers",
        [{"id": 1, "target_price": 10.0}, {"id": 2, "target_price": 5.0}],
    )
    write_table(
        tmp_path,
        "tracker_urls",
        [{"tracker_id": 1, "url": url} for url in ("a", "a", "A", None)],
    )
    write_table(
        tmp_path,
        "price_history",
        [
            {"tracker_id": 1, "price": price, "checked_at": checked_at}
            for price, checked_at in price_checks
        ],
    )
    assert values(trackers.tracker_price_summary(spark, tmp_path)) == [
        (1, 10.0, 2, 4, 4.0, 7.5, 12.0, 10.0, later_ts, True),
        (2, 5.0, 0, 0, None, None, None, None, None, None),
    ]


def test_best_candidate(spark, tmp_path):
    candidates_by_id = {
        1: (1, 2.675),
        2: (1, 9.0),
        3: (1, math.inf),
        4: (2, 4.0),
        5: (2, 5.0),
        6: (3, 6.0),
    }
    candidate_scores = [
        (1, 0.5),
        (1, 0.5),
        (2, 0.5),
        (3, 0.9),
        (4, math.nan),
        (5, None),
        (99, 1.0),
    ]
    training_rows = [
        {"row_id": row_id, "raw_data_id": page_id, "value_clean": value}
        for row_id, (page_id, value) in candidates_by_id.items()
    ]
    score_rows = [
        {"row_id": row_id, "model_name": "best", "proba": proba}
        for row_id, proba in candidate_scores
    ]
    write_table(tmp_path, "training_rows", training_rows)
    write_table(
        tmp_path,
        "candidate_scores",
        [*score_rows, {"row_id": 6, "model_name": "knn", "proba": 1.0}],
    )
    assert values(scores.best_candidate(spark, tmp_path)) == [
        (1, 1, 2.67, 0.5, 2),
        (2, 4, 4.0, 0.0, 2),
        (3, None, None, None, 0),
    ]
