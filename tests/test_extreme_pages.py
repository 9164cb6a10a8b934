"""Test that pages exceeding common parser limits are processed losslessly at linear cost. All pages are synthetic."""

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricesift.functions.json_decoding import decode_iteratively, make_decoder
from pricesift.operators.candidates import extract_numeric_candidates
from pricesift.operators.review import (
    extract_candidate_elements,
    build_candidate_review,
)
from pricesift.plans import candidates, pages
from pricesift.plans.inputs import table
from pricesift.session import create_small_df
from pricesift.sources import page_exports
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    make_line_rows,
    write_table,
)

TOKENS = [
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    '"a":',
    '"b"',
    "1",
    "-2.5e3",
    "null",
    " ",
    "NaN",
    "[]",
    '{"a":[1]}',
]


def nested(depth: int) -> str:
    return '{"price":' * depth + "7.5" + "}" * depth


def decode_or_invalid(decode, text: str):
    try:
        return decode(text)
    except ValueError:
        return "invalid"


@settings(max_examples=2000)
@given(
    st.lists(st.sampled_from(TOKENS), max_size=7).map("".join),
    st.sampled_from(["%s", "[%s]", '{"b":0,"a":%s}']),
)
def test_iterative_decoder_matches_standard_decoder(fragment, template):
    decoder = make_decoder()
    text = template % fragment
    assert decode_or_invalid(
        lambda source: decode_iteratively(source, decoder)[0], text
    ) == decode_or_invalid(decoder.decode, text)


def test_extracts_candidates_and_price_keys_from_deeply_nested_responses(
    spark, tmp_path
):
    responses = {
        900: nested(900),
        1100: nested(1100),
        20_000: nested(20_000),
        1: f'{{"Price": {"1" * 1200}}}',
    }
    write_table(
        tmp_path,
        "raw_data",
        [{"id": num_keys, "xhrs": text} for num_keys, text in responses.items()],
    )
    key_counts = (
        pages.page_features(spark, str(tmp_path))
        .select("id", "xhrs_price_keys")
        .collect()
    )
    assert dict(key_counts) == {num_keys: num_keys for num_keys in responses}
    assert sorted(candidates.xhr_candidates(spark, str(tmp_path)).collect()) == [
        (1, 1, "Price", "1" * 1200),
        *(
            (depth, 1, ".".join(["price"] * depth), "7.5")
            for depth in (900, 1100, 20_000)
        ),
    ]


def test_extreme_export_lines_are_accepted_unless_truncated(spark, tmp_path):
    responses = [nested(1100), nested(20_000), f"[{'1' * 1200}, 7.5]"]
    fields = [
        f'"xhrs": {encoded}'
        for text in responses
        for encoded in (text, json.dumps(text))
    ]
    fields.append(f'"content_html": "{"x" * 21_000_000}<b>7.5</b>"')
    lines = [f'{{"id": 1, "price_user": 7.5, {field}}}' for field in fields]
    truncated_lines = [line[:-1] for line in lines]
    write_table(
        tmp_path,
        "export_lines",
        make_line_rows("export_id", {"whole": lines, "cut": truncated_lines}),
    )
    write_table(tmp_path, "shops", [])

    exports_df = pages.load_page_exports(spark, str(tmp_path)).orderBy(
        "export_id", "line_no"
    )
    assert exports_df.select("status", "xhrs_form", "html_len").collect() == [
        *[("bad_json", None, None)] * 7,
        *[("ok", "nested", None), ("ok", "text", None)] * 3,
        ("ok", None, 21_000_010),
    ]
    training_df = candidates.build_training_set_from_export(
        spark, str(tmp_path)
    ).select("line_no", "value_clean")
    assert sorted(training_df.collect()) == [(line_no, 7.5) for line_no in range(1, 8)]


@pytest.mark.parametrize(
    ("name", "accepted"),
    [("export_lines", page_exports.accepted_pages)],
)
def test_fallback_decoder_matches_spark_on_sample_lines(spark, data, name, accepted):
    lines_df = table(spark, data, name)
    rejected_by_spark_df = lines_df.withColumn(
        "line", F.regexp_replace("line", r'^\{"', f'{{"unused": {"1" * 1200}, "')
    )
    assert_same_rows(
        *(
            accepted(df).withColumn("xhrs", F.lit(0))
            for df in (rejected_by_spark_df, lines_df)
        )
    )


@pytest.mark.parametrize(
    ("opening", "closing"),
    [("9.99<br>", ""), ("<li>9.99", "</li>")],
    ids=["flat", "nested"],
)
def test_extracted_markup_is_complete_and_linear_in_size(spark, opening, closing):
    page = f"<div>{opening * 20_000}{closing * 20_000}</div>"
    rows = extract_candidate_elements(
        create_small_df(spark, [(1, page)], "raw_data_id bigint, content_html string")
    ).collect()
    assert sorted(ordinal for row in rows for ordinal, _ in row.candidates) == list(
        range(1, 20_001)
    )
    assert sum(len(row.outer_html) for row in rows) < 3 * len(page)

    prefixes = []
    suffixes = []
    fragment = rows[0].outer_html
    while reference := re.search(r"<!--element (\d+)-->", fragment):
        prefixes.append(fragment[: reference.start()])
        suffixes.append(fragment[reference.end() :])
        fragment = rows[int(reference[1]) - 1].outer_html
    assert "".join([*prefixes, fragment, *suffixes[::-1]]) == (
        page[5:-6] if closing else page
    )


def test_review_extracts_elements_after_final_shuffle(spark, small_data):
    def score_by_value(pages_df):
        return extract_numeric_candidates(pages_df).withColumn(
            "proba", F.col("value_clean")
        )

    plan = get_executed_plan(
        build_candidate_review(table(spark, small_data, "raw_data"), score_by_value, 5)
    )
    assert "Broadcast" not in plan
    assert plan.rindex("_cut_elements") < plan.index("Exchange")
