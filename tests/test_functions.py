"""Test column expressions against Python reference results and hand-picked cases."""

import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from pricesift.functions import numbers, signals, times
from pricesift.functions.prices import MATCH_RULES, parse_price, price_match
from pricesift.functions.text import url_domain
from pricesift.session import create_small_df
from tests import brute_force
from tests.helpers import collect_dicts


def evaluate(spark, column_fn, data_type: str, values) -> list:
    df = create_small_df(spark, [[value] for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in collect_dicts(df.select(column_fn(F.col("value")).alias("result")))
    ]


def check(spark, column_fn, data_type: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, data_type, cases))) == cases


def test_parse_price_handles_locale_formats(spark):
    cases = {
        "2.149,50 €": 2149.5,
        "$1,399.00": 1399.0,
        "CHF 1'299.95": 1299.95,
        "1\u202f299,95\xa0€": 1299.95,
        "2,149": 2.149,
        "8.": 8.0,
        ".75": 0.75,
        "-5": -5.0,
        "Fr. -5,30": -5.3,
        "٦,٧٨٠.٥٠ EGP": 6780.5,
        "４６６.９５": 466.95,
        "𝟙𝟚": 12.0,
        "½ 3²": 3.0,
        "1e5": 15.0,
    }
    unparsable = [
        None,
        "",
        "abc",
        "-",
        ".",
        "24,-",
        "5-10",
        "2.480.000",
        "1.399,00,50",
        "19,99 statt 29,99",
        "9" * 400,
    ]
    check(spark, parse_price, "string", cases | dict.fromkeys(unparsable))


def test_parse_price_matches_brute_force_on_random_input(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("0123456789,,..- €a٣", k=rng.randrange(9)))
        for _ in range(5000)
    ]
    assert evaluate(spark, parse_price, "string", texts) == [
        brute_force.price(text) for text in texts
    ]


def test_parse_price_does_not_truncate_long_input(spark):
    texts = ["0." * 300_000 + "7,5", "1," * 300_000, "x" * 1_000_000 + "4"]
    assert evaluate(spark, parse_price, "string", texts) == [7.5, None, 4.0]


def test_match_rules(spark):
    cases = {
        (20.0, 20.0): [True, True, True],
        (20.005, 20.0): [False, True, True],
        (19.99, 20.0): [False, False, True],
        (100_001.0, 100_000.0): [False, False, True],
        (20.02, 20.0): [False, False, False],
        (1.0, math.inf): [False, False, False],
        (math.inf, math.inf): [False, False, False],
        (math.nan, math.nan): [False, False, False],
        (None, 1.0): [False, False, False],
    }
    match_flags = F.array(
        *(price_match(F.col("a"), F.col("b"), rule) for rule in MATCH_RULES)
    )
    actual = (
        create_small_df(spark, list(cases), "a double, b double")
        .select(match_flags)
        .collect()
    )
    assert [row[0] for row in actual] == list(cases.values())
    with pytest.raises(ValueError, match="Unknown match rule"):
        price_match(F.col("a"), F.col("b"), "roughly")


@pytest.mark.parametrize("decimals", [2, 3])
def test_rounding_uses_exact_float_value(spark, decimals):
    rng = random.Random(decimals)
    midpoints = [
        (rng.randrange(10 ** rng.randrange(1, 17)) + 0.5) / 10**decimals
        for _ in range(3000)
    ]
    samples = [rng.uniform(-1, 1) * 10 ** rng.randrange(-6, 35) for _ in range(3000)]
    values = [
        2.675,
        0.125,
        0.375,
        -2.675,
        0.0005,
        0.9995,
        0.999,
        -0.001,
        0.0,
        1e15 + 0.125,
        1e23,
        *midpoints,
        *samples,
    ]
    rounded = evaluate(
        spark, lambda value: numbers.round_exactly(value, decimals), "double", values
    )
    formatted = evaluate(
        spark,
        lambda value: numbers.format_fixed_decimals(value, decimals),
        "double",
        values,
    )
    assert rounded == [round(value, decimals) for value in values]
    assert formatted == [f"{value:.{decimals}f}" for value in values]


def test_rounding_preserves_null_and_extreme_values(spark):
    values = [None, math.inf, -1.7e308]
    assert (
        evaluate(spark, lambda value: numbers.round_exactly(value, 2), "double", values)
        == values
    )


def test_finite_clip_and_plain_decimal(spark):
    check(
        spark,
        numbers.finite,
        "double",
        {1.5: 1.5, -1e308: -1e308, math.inf: None, math.nan: None, None: None},
    )
    check(
        spark,
        lambda value: numbers.clip(value, 0, 50),
        "int",
        {-1: 0, 7: 7, 51: 50, None: None},
    )
    check(
        spark,
        numbers.plain_decimal,
        "double",
        {2e-4: "0.0002", 0.0: "0", 1e-11: "0.00000000001", 12000.0: "12000"},
    )


def test_log_scale_bins_are_monotonic(spark):
    values = [-1.7e308, -3.0, -5e-324, 0.0, 5e-324, 0.5, 1.0, 1.0000001, 19.99, 1.7e308]
    bins = evaluate(
        spark, lambda value: numbers.log_scale_bin(value, 32), "double", values
    )
    assert bins == sorted(bins)
    assert len(set(bins)) == len(values) - 1


def test_url_domain_extraction(spark):
    # The usernames and passwords in these URLs are dummy test values.
    cases = {
        "https://www.Shop.example/p?x=a@b": "shop.example",
        "HTTPS://WWW.WWW.SHOP.TEST:8443": "www.shop.test",
        "ftp://me:a@b@m.shop.test#top": "m.shop.test",
        "http://shop.test?a b|{}": "shop.test",
    }
    invalid_urls = [
        None,
        "",
        "shop.test/p",
        " http://shop.test",
        "h2://shop.test",
        "http://www./",
        "http://me@:80",
    ]
    check(spark, url_domain, "string", cases | dict.fromkeys(invalid_urls))


def test_number_format_signals_match_python(spark):
    values = [
        0.0,
        0.5,
        -7.0,
        1e-4,
        5e-05,
        1.5e-07,
        5e-324,
        1e15,
        1e16,
        2e22,
        1e23,
        9.9e17,
        1e18,
        9.9e18,
        1e19,
        -1e308,
    ]
    no_decimal_point = evaluate(spark, signals.prints_without_point, "double", values)
    digit_counts = evaluate(spark, signals.whole_digits, "double", values)
    assert no_decimal_point == ["." not in repr(value) for value in values]
    assert digit_counts == [
        min(len(f"{math.floor(abs(value))}"), 20) for value in values
    ]


def test_currency_signals(spark):
    check(
        spark,
        signals.has_currency_sign,
        "string",
        {"£5": False, "5 ZŁ": True, "5 CHF": True, "5 cm": False},
    )
    check(
        spark,
        signals.has_three_letter_code,
        "string",
        {"div": True, "x-buy": True, "span": False, "éins": False},
    )
    check(
        spark, signals.has_symbol_before_digit, "string", {"b€\xa0٥": True, "5€": False}
    )
    check(spark, signals.has_symbol_after_digit, "string", {"i2 $": True, "$2": False})


def test_timestamps_are_parsed_and_formatted_in_utc(spark):
    # This hour falls in the daylight saving gap of the session time zone.
    instant = datetime(2025, 3, 9, 2, 30, 0, 120, UTC)
    cases = {
        "2025-03-09T02:30:00.000120": instant,
        "2025-03-09T02:30:00.00012Z": instant,
        "2025-03-09T04:30:00.000120+02:00": instant,
        "2025-03-09T02:30": instant.replace(microsecond=0),
    }
    check(
        spark,
        times.parse_iso,
        "string",
        cases | dict.fromkeys(["", "2025-03-09", "2025-13-01T00:00:00", "now"]),
    )
    check(
        spark,
        times.iso_text,
        "timestamp",
        {instant: "2025-03-09T02:30:00.00012", None: None},
    )
    check(spark, times.utc_date, "timestamp", {instant: date(2025, 3, 9)})
    check(
        spark,
        times.from_epoch_millis,
        "bigint",
        {-1000: datetime(1969, 12, 31, 23, 59, 59, 0, UTC), 2**62: None},
    )
