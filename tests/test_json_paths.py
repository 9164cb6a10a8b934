"""Test recursive JSON traversal in the JVM against a reference built on Python's JSON decoder."""

import json
import random
from collections import Counter

import pytest

from pricesift.errors import InputError
from pricesift.operators.json_paths import (
    PARSER_LIMIT_MESSAGE,
    LEVELS_PER_ITERATION,
    WALK_SETTINGS,
    explode_json_leaves,
    profile_json_paths,
)
from pricesift.plans import pages
from pricesift.session import create_isolated_session, create_small_df
from tests import brute_force
from tests.helpers import get_executed_plan, write_table

# Several of these are intentionally invalid.
EDGE_CASE_RESPONSES = [
    *(
        None,
        "",
        " ",
        "null",
        "true",
        "2.5",
        '"2,50 €"',
        "[]",
        "{}",
        "[[], {}]",
        "NaN",
        "1 2",
        "1],[2",
        "{'a': 1}",
    ),
    '{"a": 1, "a": {"b": 2.5}}',
    '{"a.b": 2.5, "a": {"b": 2.505}, "": {"": 1}, ".": 3, "A": [[2.49, 2.51], "2.5", null]}',
    '{"\\u00e9\\n": "x", "big": 1e999, "long": 123456789012345678901234567890123456789012, "same": 25e-1}',
    '{"cut": [' + "[1]," * 2000,
    *(
        "[" * depth + "2.5" + "]" * depth
        for depth in range(LEVELS_PER_ITERATION - 1, LEVELS_PER_ITERATION + 2)
    ),
    '{"a": 1, "k": ' * 20 + "[]" + "}" * 20,
]


def leaves(value, path: str = "") -> list[tuple]:
    if isinstance(value, dict):
        return [
            leaf
            for key, child in value.items()
            for leaf in leaves(child, f"{path}.{key}")
        ]
    if isinstance(value, list):
        return [leaf for child in value for leaf in leaves(child, f"{path}[]")]
    json_type = {str: "string", float: "number", bool: "boolean", type(None): "null"}[
        type(value)
    ]
    return [
        (
            path.removeprefix("."),
            json_type,
            brute_force.price(value) if json_type in ("string", "number") else None,
        )
    ]


def expected_path_profile(rows: list[dict]) -> list[tuple]:
    leaf_counts = Counter()
    page_counts = Counter()
    matched_page_counts = Counter()
    for page in rows:
        try:
            value = json.loads(page["xhrs"] or "", parse_int=float, parse_constant=int)
        except ValueError:
            continue
        price = brute_force.price(page["price_user"])
        page_leaves = [
            ((brute_force.domain(page["url"]) or "", path, json_type), number)
            for path, json_type, number in leaves(value)
        ]
        leaf_counts.update(key for key, _ in page_leaves)
        page_counts.update({key for key, _ in page_leaves})
        matched_page_counts.update(
            {
                key
                for key, number in page_leaves
                if None not in (number, price) and abs(number - price) < 0.01
            }
        )
    return sorted(
        (*key, count, page_counts[key], matched_page_counts[key])
        for key, count in leaf_counts.items()
    )


def random_json_value(rng: random.Random, depth: int):
    children = [
        random_json_value(rng, depth - 1)
        for _ in range(rng.randrange(4) if depth else 0)
    ]
    return rng.choice(
        [children, dict(zip("abc", children))] * 2
        + [rng.choice([2.5, 7, "2,50", "x", None, False])]
    )


def test_profiles_edge_cases_in_unconfigured_session(spark, tmp_path):
    rng = random.Random(3)
    texts = EDGE_CASE_RESPONSES * 3 + [
        json.dumps(random_json_value(rng, 11)) for _ in range(60)
    ]
    urls = [None, "https://www.a.example/", "http://A.example"]
    prices = ["2.50", "2.50", "n/a"]
    rows = [
        {
            "id": i,
            "xhrs": text,
            "url": rng.choice(urls),
            "price_user": rng.choice(prices),
        }
        for i, text in enumerate(texts)
    ]
    write_table(tmp_path, "raw_data", rows)
    strict_session = create_isolated_session(
        spark, dict(zip(WALK_SETTINGS, ["false", "5"]))
    )
    assert sorted(
        pages.xhr_path_profile(strict_session, str(tmp_path)).collect()
    ) == expected_path_profile(rows)
    with pytest.raises(InputError, match="allowDuplicateKeys=true and .*RowLimit=-1"):
        profile_json_paths(strict_session.read.parquet(f"{tmp_path}/raw_data.parquet"))


def test_explode_json_leaves_does_not_use_python_workers(spark):
    leaves_df = explode_json_leaves(
        create_small_df(spark, [(1, '{"a": [true, null]}')], "id int, text string"),
        "text",
    )
    assert "Python" not in get_executed_plan(leaves_df)
    assert sorted(leaves_df.collect()) == [
        (1, "a[]", "boolean", "true"),
        (1, "a[]", "null", None),
    ]


OVERSIZED_JSON = {
    "depth": "[" * 1000 + "]" * 1000,
    "number": f'{{"a": {"7" * 1001}}}',
    "key": f'{{"{"k" * 50_001}": 1}}',
}


@pytest.mark.parametrize("text", OVERSIZED_JSON.values(), ids=OVERSIZED_JSON)
def test_parser_limit_error_identifies_the_row(spark, text):
    with pytest.raises(Exception, match=f'{PARSER_LIMIT_MESSAGE} in {{"id":7}}'):
        explode_json_leaves(
            create_small_df(spark, [(7, text)], "id int, text string"), "text"
        ).collect()
