"""Naive single-machine reference implementations of logic that SQL cannot express, independent of the library."""

import json
import math
import re
from html.parser import HTMLParser

import numpy as np

VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
FEATURES = ("value_clean", "depth", "css_len", "has_currency")


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def price(text) -> float | None:
    if isinstance(text, float):
        return text
    numeric_chars = [char for char in text or "" if char.isdecimal() or char in ",.-"]
    separators = [char for char in numeric_chars if char in ",."]
    thousands_separators = set(separators) - set(separators[-1:])
    try:
        number = float(
            "".join(
                char for char in numeric_chars if char not in thousands_separators
            ).replace(",", ".")
        )
    except ValueError:
        return None
    return number if math.isfinite(number) else None


def domain(url: str | None) -> str | None:
    scheme, separator, rest = (url or "").partition("://")
    if not (separator and scheme.isascii() and scheme.isalpha()):
        return None
    return (
        re.split("[/?#]", rest)[0]
        .rpartition("@")[2]
        .partition(":")[0]
        .lower()
        .removeprefix("www.")
        or None
    )


class _TextNodeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [("[document]", "")]
        self.found = []

    def handle_starttag(self, tag, attrs):
        if tag not in VOID_ELEMENTS:
            self.path.append((tag, " ".join((dict(attrs).get("class") or "").split())))

    def handle_startendtag(self, tag, attrs):
        pass

    def handle_endtag(self, tag):
        matches = [level for level, (name, _) in enumerate(self.path) if name == tag]
        if matches:
            del self.path[matches[-1] :]

    def handle_data(self, data):
        if any(char.isdecimal() for char in data):
            self.found.append((data.strip(), *self.path[-1], len(self.path)))

    handle_comment = handle_data


def extract_text_nodes(markup: str | None) -> list[tuple]:
    parser = _TextNodeParser()
    parser.feed(markup or "")
    parser.close()
    return parser.found


def json_leaves(value, path: str = "") -> list[tuple]:
    if isinstance(value, dict):
        return [
            leaf for key in value for leaf in json_leaves(value[key], f"{path}.{key}")
        ]
    if isinstance(value, list):
        return [
            leaf
            for index, item in enumerate(value)
            for leaf in json_leaves(item, f"{path}[{index}]")
        ]
    if value is None or (
        isinstance(value, str)
        and not re.fullmatch(r"\d{1,4}([.,]\d{3})*[.,]\d{2}", value)
    ):
        return []
    return [(str(value), path.removeprefix("."))]


def try_parse_json(text):
    try:
        return json.loads(text) if isinstance(text, str) else text
    except ValueError:
        return None


def candidates(page: dict) -> list[dict]:
    columns = (
        "cand_ord",
        "source",
        "value_raw",
        "tag",
        "css_class",
        "depth",
        "json_path",
    )
    rows = [
        ("html", *node, None) for node in extract_text_nodes(page.get("content_html"))
    ]
    rows += [
        ("xhrs", text, None, None, None, path)
        for text, path in json_leaves(try_parse_json(page.get("xhrs")))
    ]
    return [
        {"raw_data_id": page["id"]} | dict(zip(columns, (ordinal, *row)))
        for ordinal, row in enumerate(rows, 1)
    ]


def extract_numeric_candidates(page: dict) -> list[dict]:
    return [
        candidate
        | {
            "value_clean": price(candidate["value_raw"]),
            "depth": candidate["depth"] or -1,
            "tag": candidate["tag"] or "",
            "css_len": len(candidate["css_class"] or ""),
            "has_currency": int(bool({"€", "$"} & set(candidate["value_raw"]))),
        }
        for candidate in candidates(page)
        if price(candidate["value_raw"]) is not None
    ]


def has_currency_marker(text: str) -> int:
    currency_symbols = set("zZłŁkKrRaA€$₫₩¥₹₽₴₺₦₱₲₵₸₡₪₭៛₮₣₧₨₤₥₯₰₳₼₾₿")
    return int(bool(currency_symbols & set(text) or re.search("[A-Za-z]{3}", text)))


def text_features(candidate: dict) -> dict:
    text = candidate["value_raw"].lower()
    return select_fields(candidate, "value_clean", "depth", "css_len") | {
        "has_currency": has_currency_marker(candidate["value_raw"]),
        "contains_comma": int("," in text),
        "contains_dot": int("." in text),
        "discount_word": int(
            any(
                word in text
                for word in ("sale", "angebot", "rabatt", "deal", "reduziert")
            )
        ),
        "strike_word": int(
            any(word in text for word in ("old", "strike", "durchgestrichen", "uvp"))
        ),
        **{
            f"tag_is_{name}": int(candidate["tag"] == name)
            for name in ("span", "div", "ins", "del")
        },
    }


def shop_id(page_domain: str | None, shops: list[dict]) -> int | None:
    return min(
        (shop["id"] for shop in shops if page_domain and shop["domain"] == page_domain),
        default=None,
    )


def training_rows(page: dict, shops: list[dict]) -> list[dict]:
    user_price = price(page.get("price_user"))
    page_shop_id = shop_id(domain(page.get("url")), shops)
    return [
        select_fields(candidate, "raw_data_id", "cand_ord")
        | {"shop_id": page_shop_id}
        | select_fields(candidate, "source", "value_clean")
        | {"match_with_user": int(abs(candidate["value_clean"] - user_price) < 0.01)}
        | select_fields(candidate, "depth", "tag", "css_len", "has_currency")
        | {"price_user": user_price}
        for candidate in (
            extract_numeric_candidates(page) if user_price is not None else []
        )
    ]


def parse_exported_pages(lines: list[dict]) -> list[tuple[dict, dict]]:
    """Return (key, page) for each valid line, oldest first. The key holds export_id and line_no."""
    pages = [
        (select_fields(line, "export_id", "line_no"), try_parse_json(line["line"]))
        for line in lines
    ]
    valid_pages = [
        (key, page)
        for key, page in pages
        if isinstance(page, dict) and type(page.get("id")) is int
    ]
    return sorted(valid_pages, key=lambda pair: [*pair[0].values()])


def has_valid_features(row: dict) -> bool:
    return all(row[name] is not None and math.isfinite(row[name]) for name in FEATURES)


def nearest(
    queries: list[dict], train_rows: list[dict], k: int
) -> list[list[tuple[float, int, int]]]:
    """Return (squared distance, row_id, label) for each query's k nearest neighbours, excluding the query itself."""
    train_rows = sorted(train_rows, key=lambda row: row["row_id"])
    feature_columns = np.array(
        [[row[name] for row in train_rows] for name in FEATURES], float
    )
    neighbours = []
    for query in queries:
        with np.errstate(over="ignore"):
            squared_diffs = [
                (query[name] - column) ** 2
                for name, column in zip(FEATURES, feature_columns)
            ]
            distances = (
                squared_diffs[0]
                + squared_diffs[1]
                + squared_diffs[2]
                + squared_diffs[3]
            )
        max_distance = (
            np.partition(distances, k)[k] if len(train_rows) > k else math.inf
        )
        indices = sorted(
            np.flatnonzero(distances <= max_distance), key=distances.__getitem__
        )[: k + 1]
        rows = [
            (
                float(distances[i]),
                train_rows[i]["row_id"],
                train_rows[i]["match_with_user"],
            )
            for i in indices
        ]
        neighbours.append([row for row in rows if row[1] != query.get("row_id")][:k])
    return neighbours
