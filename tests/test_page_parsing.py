"""Tests for the per-page HTML and JSON parsers used in candidate extraction."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricesift.operators import markup as markup_reader
from pricesift.functions.json_decoding import make_decoder
from pricesift.operators.markup import Place, close_elements
from pricesift.operators.responses import extract_price_leaves
from tests import brute_force

# Synthetic fragments that combine into malformed HTML.
HTML_FRAGMENTS = st.sampled_from(
    [
        *(
            "<div>",
            "</div>",
            "<DIV class=' a  b '>",
            '<p class="x&amp;y" id=1>',
            "</P >",
            "<li class=c/d>",
            "</li>",
        ),
        *(
            "<span title='1 > 0' CLASS=big>",
            "</span>",
            "<br>",
            "</br>",
            '<img alt="2">',
            "<i class='icon'/>",
            "</b>",
        ),
        *(
            "<script>if (a<2) b = '</div>&amp;'</script>",
            "<STYLE class=s>p>b{top:0}</style>",
            "<script src=x />",
        ),
        *(
            "<!-- 4 &amp; -->",
            "<!-- note -->",
            "<!DOCTYPE html>",
            "19,99&nbsp;&euro;",
            " text ",
            "&#53;",
            "٣",
            "²",
            "\n",
        ),
    ]
)
HTML_PAGES = st.lists(HTML_FRAGMENTS, max_size=30).map("".join)
# Share one root across all pages, as a batch does, to catch state leaking between pages.
ROOT = Place()


def extract_digit_texts(markup: str) -> list[tuple]:
    return [
        (text, node.tag, node.css_class, node.depth)
        for text, node in markup_reader.find_digit_texts(markup, ROOT)
    ]


@settings(max_examples=500, database=None, deadline=None)
@given(HTML_PAGES)
def test_extracted_text_matches_standard_parser(markup):
    assert extract_digit_texts(markup) == brute_force.extract_text_nodes(markup)


@settings(max_examples=300, database=None, deadline=None)
@given(HTML_PAGES)
def test_each_rewritten_parent_contains_its_candidate(markup):
    rewritten, parents = close_elements(markup, ROOT)
    for text, tag, start, end in parents:
        element = rewritten[start:end].decode()
        assert tag == "[document]" or re.fullmatch(f"(?is)<{tag}.*</{tag}>", element)
        assert any(
            text in content and parent == tag
            for content, parent, _, _ in brute_force.extract_text_nodes(element)
        )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("", []),
        ("<html><span>€1.399,00</span></html>", [("€1.399,00", "span", "", 3)]),
        ("1 < 2 <3", [("1 < 2 <3", "[document]", "", 1)]),
        (
            "<ul><li>1<li>2</ul>3",
            [("1", "li", "", 3), ("2", "li", "", 4), ("3", "[document]", "", 1)],
        ),
        ("<b>1</i>2</b>", [("1", "b", "", 2), ("2", "b", "", 2)]),
        ("<a href=/p/>1</a>", [("1", "a", "", 2)]),
        ("<a data-class=x title='class=y'>1</a>", [("1", "a", "", 2)]),
        ("<b>1<script>cut = 2", [("1", "b", "", 2), ("cut = 2", "script", "", 3)]),
        ("<b>1<!-- 2", [("1", "b", "", 2), ("2", "b", "", 2)]),
        (
            '<!DOCTYPE 4.01><?xml 1?><![CDATA[ > 2 ]]><b>3<i class="4',
            [("3", "b", "", 2)],
        ),
        ("<b>&#" + "1" * 5000 + ";2", [("\ufffd2", "b", "", 2)]),
    ],
    ids=lambda value: str(value)[:40],
)
def test_markup_edge_cases(markup, expected):
    assert extract_digit_texts(markup) == expected


def test_parses_deeply_nested_markup_with_unmatched_end_tags():
    assert extract_digit_texts("<div>" * 100_000 + "</p>" * 100_000 + "7") == [
        ("7", "div", "", 100_001)
    ]
    assert extract_digit_texts("<li></p>" * 100_000 + "7") == [("7", "li", "", 100_001)]


def test_close_elements_adds_missing_end_tags():
    rewritten, [(_, _, start, end)] = close_elements(
        "<ul><li class='a'>&euro; 5 &lt; </p><b>x<br></ul>", ROOT
    )
    assert rewritten[start:end].decode() == "<li class='a'>€ 5 &lt; <b>x<br></b></li>"


@pytest.mark.parametrize(
    ("responses", "expected"),
    [
        (
            '{"a": {"b": [{"c": 2.50}, null, true]}}',
            [("2.5", "a.b[0].c"), ("True", "a.b[2]")],
        ),
        (
            "[5e2, 1e-7, 1.5e16, -0]",
            [("500.0", "[0]"), ("1e-07", "[1]"), ("1.5e+16", "[2]"), ("0", "[3]")],
        ),
        ('{"a": 1, "b": 2, "a": "1.299,00"}', [("1.299,00", "a"), ("2", "b")]),
        ('["12", "12.5", "12345.00", " 1.00", "1.00\\n", "٣.٥٠"]', [("٣.٥٠", "[5]")]),
        ('{"\\ud83d": 1}', [("1", "?")]),
        ("7" * 5000, [("7" * 5000, "")]),
        ("[" * 3000 + "1" + "]" * 3000, [("1", "[0]" * 3000)]),
        ('"{\\"a\\": 1}"', []),
        ('{"a": 1', []),
        ("{'a': 1}", []),
        ("[1, NaN]", []),
        ("[1] [2]", []),
    ],
    ids=lambda value: str(value)[:40],
)
def test_json_response_edge_cases(responses, expected):
    assert extract_price_leaves(responses, make_decoder()) == expected
