"""Test the k-nearest-neighbour join against a brute-force search."""

import math
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pricesift.operators import neighbours as join
from pricesift.operators import skew
from pricesift.operators.boxes import KDTree
from pricesift.plans import neighbours
from pricesift.plans.inputs import table
from tests import brute_force
from tests.brute_force import select_fields
from tests.helpers import assert_same_rows, collect_dicts, stored, write_table

EXTREME_VALUES = [
    0.0,
    1.0,
    2.0,
    2.5,
    -3.0,
    1e16,
    1e16 + 2,
    3.75e21,
    1e200,
    1.7e308,
    -1.7e308,
]


def make_edge_case_rows(count: int, seed: int) -> list[dict]:
    """Generate rows with duplicate vectors (about a third), ties, invalid values and outliers whose distances overflow."""
    rng = random.Random(seed)

    def generate_vector() -> tuple:
        if rng.random() < 1 / 3:
            return 19.99, 8, 5, 1
        value = rng.choice(
            [float(rng.randrange(40)), round(rng.lognormvariate(4, 3), 2)]
        )
        return (
            value,
            rng.randrange(-1, 12),
            rng.choice([0, 0, 0, 5, 11, rng.randrange(1500)]),
            rng.randrange(2),
        )

    vectors = [generate_vector() for _ in range(count)] + [
        (value, 3, 0, 0) for value in [*EXTREME_VALUES, -0.0, math.nan, math.inf, None]
    ]
    ids = rng.sample(range(-(2**62), 2**62, 2**40), len(vectors))
    return [
        {
            "row_id": row_id,
            "raw_data_id": 1,
            "source": "html",
            "match_with_user": rng.randrange(2),
        }
        | dict(zip(brute_force.FEATURES, vector))
        for row_id, vector in zip(ids, vectors)
    ]


def brute_force_neighbours(rows: list[dict]) -> list[dict]:
    valid_rows = list(filter(brute_force.has_valid_features, rows))
    return [
        {
            "row_id": row["row_id"],
            "place": rank,
            "neighbour_id": neighbour_id,
            "distance": math.sqrt(squared_distance),
            "neighbour_label": label,
        }
        for row, nearest in zip(
            valid_rows, brute_force.nearest(valid_rows, valid_rows, 3)
        )
        for rank, (squared_distance, neighbour_id, label) in enumerate(nearest, 1)
    ]


def expected_knn_votes(queries: list[dict], train_rows: list[dict]) -> list[float]:
    return [
        sum(label for *_, label in nearest) / len(nearest)
        for nearest in brute_force.nearest(queries, train_rows, 3)
    ]


@pytest.fixture
def many_small_cells(monkeypatch, as_on_a_cluster):
    monkeypatch.setattr(join, "CELL_SIZES", (20, 100))
    monkeypatch.setattr(join, "SAMPLE_PER_CELL", 8)
    monkeypatch.setattr(join, "QUERIES_PER_TASK", (20, 40))
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 50)


def points(max_count: int):
    return arrays(
        float,
        st.tuples(st.integers(1, max_count), st.just(4)),
        elements=st.sampled_from(EXTREME_VALUES),
    )


@settings(max_examples=200, database=None, deadline=None)
@given(points(60), points(10), st.booleans())
def test_kd_tree_finds_nearest_points_and_breaks_ties_by_index(
    train_points, queries, fill_space
):
    actual = KDTree(train_points, leaf_size=2, fill_space=fill_space).nearest(
        queries, 3
    )
    rows = [
        dict(zip(brute_force.FEATURES, point), row_id=index, match_with_user=0)
        for index, point in enumerate(train_points)
    ]
    expected = brute_force.nearest(
        [dict(zip(brute_force.FEATURES, query)) for query in queries], rows, 3
    )
    assert [
        [(match.real, match.imag, 0) for match in matches[: len(train_points)]]
        for matches in actual
    ] == expected


def test_knn_matches_brute_force_on_sample_data(spark, data):
    assert_same_rows(
        neighbours.nearest_neighbours(spark, data),
        brute_force_neighbours(stored(data, "training_rows")),
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_knn_handles_edge_cases_across_many_cells(
    spark, tmp_path, many_small_cells, seed
):
    rows = make_edge_case_rows(3000, seed)
    write_table(tmp_path, "training_rows", rows)
    assert_same_rows(
        neighbours.nearest_neighbours(spark, str(tmp_path)),
        brute_force_neighbours(rows),
    )


@pytest.mark.parametrize("count", [1, 3])
@pytest.mark.parametrize(
    "query", [neighbours.nearest_neighbours, neighbours.approx_nearest_neighbours]
)
def test_fewer_rows_than_neighbours(spark, tmp_path, query, count):
    rows = make_edge_case_rows(count, 3)[:count]
    write_table(tmp_path, "training_rows", rows)
    assert_same_rows(query(spark, str(tmp_path)), brute_force_neighbours(rows))


def test_approximate_search_is_complete_and_deterministic_with_high_recall(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(join, "CELL_SIZES", (500, 1000))
    rows = make_edge_case_rows(8000, 4)
    write_table(tmp_path, "training_rows", rows)
    exact = brute_force_neighbours(rows)
    approximate = collect_dicts(
        neighbours.approx_nearest_neighbours(spark, str(tmp_path))
    )

    assert_same_rows(
        [select_fields(row, "row_id", "place") for row in approximate],
        [select_fields(row, "row_id", "place") for row in exact],
    )
    assert_same_rows(
        neighbours.approx_nearest_neighbours(spark, str(tmp_path)), approximate
    )
    kth_distances = {row["row_id"]: row["distance"] for row in exact}
    assert (
        np.mean(
            [row["distance"] <= kth_distances[row["row_id"]] for row in approximate]
        )
        >= 0.9
    )


def test_knn_page_predictions_match_brute_force(spark, small_data, many_small_cells):
    pages = stored(small_data, "raw_data")
    train_rows = list(
        filter(brute_force.has_valid_features, stored(small_data, "training_rows"))
    )
    candidates = [
        row for page in pages for row in brute_force.extract_numeric_candidates(page)
    ]
    scored_rows = [
        row | {"proba": proba, "tag": row["tag"] or None}
        for row, proba in zip(candidates, expected_knn_votes(candidates, train_rows))
    ]
    ranked_by_page = {
        page_id: sorted(page_rows, key=lambda row: -row["proba"])
        for page_id, page_rows in groupby(
            scored_rows, key=lambda row: row["raw_data_id"]
        )
    }

    detail_columns = (
        "cand_ord",
        "value_clean",
        "proba",
        "source",
        "value_raw",
        "tag",
        "css_class",
        "json_path",
    )
    top_candidates = [
        {"raw_data_id": page_id, "place": rank} | select_fields(row, *detail_columns)
        for page_id, page_rows in ranked_by_page.items()
        for rank, row in enumerate(page_rows[:5], 1)
    ]
    assert_same_rows(neighbours.knn_top_candidates(spark, small_data), top_candidates)

    predictions = {
        page_id: select_fields(page_rows[0], "cand_ord", "proba")
        | {"predicted_price": round(page_rows[0]["value_clean"], 2)}
        for page_id, page_rows in ranked_by_page.items()
    }
    null_prediction = dict.fromkeys(["cand_ord", "proba", "predicted_price"])
    expected = [
        {"raw_data_id": page["id"]} | predictions.get(page["id"], null_prediction)
        for page in pages
    ]
    assert_same_rows(neighbours.knn_predict_prices(spark, small_data), expected)


def test_empty_training_set_yields_null_predictions(spark, tmp_path):
    write_table(tmp_path, "training_rows", [])
    write_table(tmp_path, "raw_data", [{"id": 7, "content_html": "<b>5</b>"}])
    assert neighbours.knn_predict_prices(spark, str(tmp_path)).collect() == [
        (7, None, None, None)
    ]
    assert neighbours.knn_top_candidates(spark, str(tmp_path)).isEmpty()


def test_held_out_rows_are_scored_using_only_training_rows(spark, small_data):
    results_by_id = {
        row["row_id"]: row
        for row in collect_dicts(neighbours.train_knn_model(spark, small_data))
    }
    valid_rows = list(
        filter(brute_force.has_valid_features, stored(small_data, "training_rows"))
    )
    train_rows, test_rows = (
        [row for row in valid_rows if results_by_id[row["row_id"]]["split"] == split]
        for split in ("train", "test")
    )

    assert (len(results_by_id), len(test_rows)) == (
        len(valid_rows),
        math.ceil(len(valid_rows) / 5),
    )
    assert {
        (
            results_by_id[row["row_id"]]["proba"],
            results_by_id[row["row_id"]]["predicted"],
        )
        for row in train_rows
    } == {(None, None)}
    for row, proba in zip(test_rows, expected_knn_votes(test_rows, train_rows)):
        assert select_fields(results_by_id[row["row_id"]], "proba", "predicted") == {
            "proba": proba,
            "predicted": int(proba > 0.5),
        }
