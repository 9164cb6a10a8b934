"""Test queries over page markup against a brute-force reference, using sample and edge-case pages."""

from collections import Counter, defaultdict

import pytest

from pricesift.plans import candidates, pages, streams
from tests import brute_force
from tests.brute_force import select_fields
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    get_executed_plan,
    stored,
    write_table,
)
from tests.odd_pages import write_edge_case_pages

CANDIDATE_KEY = ("raw_data_id", "cand_ord")


@pytest.fixture(scope="module", params=["sample", "odd"])
def data(request, spark, data, tmp_path_factory):
    return (
        data
        if request.param == "sample"
        else write_edge_case_pages(tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture(scope="module")
def captured(data):
    return stored(data, "raw_data")


@pytest.fixture(scope="module")
def shops(data):
    return stored(data, "shops")


@pytest.fixture(scope="module")
def exported(data):
    return brute_force.parse_exported_pages(stored(data, "export_lines"))


@pytest.fixture(scope="module")
def found(captured):
    return [
        candidate for page in captured for candidate in brute_force.candidates(page)
    ]


@pytest.fixture(scope="module")
def numeric(captured):
    return [
        candidate
        for page in captured
        for candidate in brute_force.extract_numeric_candidates(page)
    ]


@pytest.fixture(scope="module")
def labelled(captured, shops):
    return {page["id"]: brute_force.training_rows(page, shops) for page in captured}


def test_html_candidates(spark, data, found):
    expected = [
        select_fields(
            candidate, *CANDIDATE_KEY, "value_raw", "tag", "css_class", "depth"
        )
        for candidate in found
        if candidate["source"] == "html"
    ]
    assert_same_rows(
        candidates.html_candidates(spark, data).withColumnRenamed(
            "html_ord", "cand_ord"
        ),
        expected,
    )


def test_outer_html_contains_its_candidates(spark, small_data):
    markup_df = candidates.html_candidate_markup(spark, small_data)
    exploded_df = markup_df.selectExpr("raw_data_id", "inline(candidates)", "tag")
    assert_same_rows(
        exploded_df,
        candidates.html_candidates(spark, small_data).drop("css_class", "depth"),
    )
    for row in collect_dicts(markup_df):
        text_tag_pairs = [
            node[:2] for node in brute_force.extract_text_nodes(row["outer_html"])
        ]
        assert all(
            (candidate["value_raw"], row["tag"]) in text_tag_pairs
            for candidate in row["candidates"]
        )


def test_xhr_candidates(spark, data, captured):
    expected = [
        {
            "raw_data_id": page["id"],
            "xhr_ord": ordinal,
            "json_path": path,
            "value_raw": text,
        }
        for page in captured
        for ordinal, (text, path) in enumerate(
            brute_force.json_leaves(brute_force.try_parse_json(page["xhrs"])), 1
        )
    ]
    assert_same_rows(candidates.xhr_candidates(spark, data), expected)


def test_page_candidates(spark, data, captured, found):
    page_fields = {
        page["id"]: select_fields(page, "created_at", "fingerprint", "price_user")
        for page in captured
    }
    assert_same_rows(
        candidates.page_candidates(spark, data),
        [candidate | page_fields[candidate["raw_data_id"]] for candidate in found],
    )


def test_inference_candidates(spark, data, numeric):
    expected = [
        select_fields(
            candidate,
            *CANDIDATE_KEY,
            "source",
            "value_clean",
            "depth",
            "tag",
            "css_len",
            "has_currency",
        )
        for candidate in numeric
    ]
    assert_same_rows(candidates.inference_candidates(spark, data), expected)


def test_text_features(spark, data, numeric):
    expected = [
        select_fields(candidate, *CANDIDATE_KEY) | brute_force.text_features(candidate)
        for candidate in numeric
    ]
    assert_same_rows(candidates.price_text_features(spark, data), expected)


def test_clamped_features(spark, data, found):
    expected = [
        select_fields(candidate, *CANDIDATE_KEY)
        | {
            "value_clean": min(
                max(brute_force.price(candidate["value_raw"]) or 0.0, 0.0), 1e9
            ),
            "depth": min(candidate["depth"] or 0, 100),
            "css_len": min(len(candidate["css_class"] or ""), 1000),
            "has_currency": brute_force.has_currency_marker(candidate["value_raw"]),
        }
        for candidate in found
    ]
    assert_same_rows(candidates.clamped_candidate_features(spark, data), expected)


def test_flattened_samples(spark, data, captured, numeric):
    page_features = {
        row.pop("id"): row for row in collect_dicts(pages.page_features(spark, data))
    }
    null_features = [(0, dict.fromkeys(brute_force.text_features(numeric[0])))]
    expected = []
    for page in captured:
        price_text = (page["price_element"] or {}).get("text") or ""
        options = filter(None, page["product_options"] or [])
        details = {
            "page_title_length": len(page["page_title"] or ""),
            "url_length": len(page["url"] or ""),
            "price_text_len": len(price_text),
            "lang": (
                "unknown" if page["user_language"] is None else page["user_language"]
            ),
            "price_contains_eur": "€" in price_text,
            "option_values": sorted(
                {
                    f"option_{(o['name'] or '').lower()}": o["value"] or ""
                    for o in options
                }.items()
            ),
        }
        candidate_features = [
            (candidate["cand_ord"], brute_force.text_features(candidate))
            for candidate in brute_force.extract_numeric_candidates(page)
        ]
        expected += [
            {"raw_data_id": page["id"], "cand_ord": ordinal}
            | page_features[page["id"]]
            | features
            | details
            for ordinal, features in candidate_features or null_features
        ]
    samples = collect_dicts(candidates.flattened_samples(spark, data))
    assert_same_rows(
        [
            row | {"option_values": sorted(row["option_values"].items())}
            for row in samples
        ],
        expected,
    )


@pytest.mark.parametrize(
    "query", [candidates.build_training_set, streams.stream_training_rows]
)
def test_training_set(spark, data, labelled, query):
    assert_same_rows(
        query(spark, data), [row for rows in labelled.values() for row in rows]
    )


def test_training_set_from_exports(spark, data, exported, shops):
    expected = [
        key | row
        for key, page in exported
        for row in brute_force.training_rows(page, shops)
    ]
    assert_same_rows(candidates.build_training_set_from_export(spark, data), expected)


def test_refreshed_training_set(spark, data, exported, shops):
    latest_pages = {page["id"]: (key, page) for key, page in exported}.values()
    expected = [
        row | select_fields(key, "export_id")
        for key, page in latest_pages
        for row in brute_force.training_rows(page, shops)
    ]
    assert_same_rows(candidates.refresh_training_set(spark, data), expected)


def test_regression_dataset(spark, data, exported):
    expected = [
        key
        | select_fields(candidate, "cand_ord")
        | brute_force.text_features(candidate)
        | {"target": target}
        for key, page in exported
        if (target := brute_force.price(page.get("price_user"))) is not None
        for candidate in brute_force.extract_numeric_candidates(page)
    ]
    assert_same_rows(candidates.build_regression_dataset(spark, data), expected)


def test_page_search(spark, data, exported):
    first_match_by_export = {
        key["export_id"]: (key, page)
        for key, page in reversed(exported)
        if "ali" in (page.get("url") or "")
    }
    expected = [
        key
        | select_fields(page, "id", "url")
        | {
            "candidate_values": [
                candidate["value_clean"]
                for candidate in brute_force.extract_numeric_candidates(page)
            ]
        }
        for key, page in first_match_by_export.values()
    ]
    assert expected
    assert_same_rows(pages.find_page_by_url(spark, data), expected)


def coverage(captured, rows_by_page, key_func) -> dict:
    totals = defaultdict(Counter)
    for page in captured:
        matched_sources = {
            row["source"] for row in rows_by_page[page["id"]] if row["match_with_user"]
        }
        totals[key_func(page)].update(
            page_count=1,
            priced_pages=int(brute_force.price(page["price_user"]) is not None),
            candidates=len(rows_by_page[page["id"]]),
            covered_pages=int(bool(matched_sources)),
            xhr_only_pages=int(matched_sources == {"xhrs"}),
        )
    return totals


def test_coverage_by_shop(spark, data, captured, labelled, shops):
    expected = [
        {"domain": domain, "shop_id": brute_force.shop_id(domain, shops), **counts}
        | {
            "coverage": (
                counts["covered_pages"] / counts["priced_pages"]
                if counts["priced_pages"]
                else None
            )
        }
        for domain, counts in coverage(
            captured, labelled, lambda page: brute_force.domain(page["url"]) or ""
        ).items()
    ]
    assert_same_rows(candidates.candidate_coverage_by_shop(spark, data), expected)


def test_streamed_daily_coverage(spark, data, captured, labelled):
    dated_pages = [page for page in captured if page["created_at"]]
    totals = coverage(
        dated_pages,
        labelled,
        lambda page: (page["created_at"].date(), brute_force.domain(page["url"]) or ""),
    )
    expected = [
        {"capture_date": day, "domain": domain}
        | select_fields(counts, "page_count", "priced_pages", "covered_pages")
        for (day, domain), counts in totals.items()
    ]
    assert_same_rows(streams.stream_daily_coverage(spark, data), expected)


def test_page_features_use_full_text_and_decoded_json(spark, tmp_path):
    long_page = " " * 1_000_000 + "EUR 1" + ".000" * 100_000 + ",50 ٣"
    responses = (
        r'{"price": "PRICE", "price": "a \"price\" price", "n": [{"listPrice": 1}]}'
    )
    write_table(
        tmp_path,
        "raw_data",
        [
            {"id": 1, "content_html": long_page, "xhrs": responses},
            {"id": 2, "xhrs": '"price" x'},
        ],
    )
    columns = (
        "id",
        "html_len",
        "num_currency_tokens",
        "num_price_patterns",
        "xhrs_price_keys",
    )
    actual = pages.page_features(spark, str(tmp_path)).select(*columns).collect()
    assert sorted(actual) == [(1, 1_000_000, 1, 2, 4), (2, 0, 0, 0, 0)]


@pytest.mark.parametrize(
    "query",
    [
        candidates.inference_candidates,
        candidates.flattened_samples,
        candidates.candidate_coverage_by_shop,
    ],
)
def test_plan_has_single_python_udf_evaluation(spark, small_data, query):
    assert get_executed_plan(query(spark, small_data)).count("ArrowEvalPython") == 1


def test_xhr_candidates_prunes_unused_columns(spark, small_data):
    assert "ReadSchema: struct<id:bigint,xhrs:string>" in get_executed_plan(
        candidates.xhr_candidates(spark, small_data)
    )
