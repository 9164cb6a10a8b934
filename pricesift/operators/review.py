"""Extract candidates with their surrounding HTML for manual review of rankings."""

from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesift.functions.evaluation import arrow_batch_udf
from pricesift.functions.prices import price_match
from pricesift.operators.candidates import iter_strings
from pricesift.operators.labelling import with_user_price
from pricesift.operators.markup import (
    DOCUMENT,
    Place,
    close_elements,
    iter_with_shared_root,
)
from pricesift.operators.ranking import PAGE_KEYS, rank_candidates

# An extracted element up to this size is also inlined in its enclosing element's HTML.
MAX_INLINE_BYTES = 256

_TEXT, _INT = pa.string(), pa.int32()
_ELEMENT_CANDIDATES_TYPE = pa.list_(pa.struct({"html_ord": _INT, "value_raw": _TEXT}))
_ELEMENTS_TYPE = pa.list_(
    pa.struct(
        {
            "element_no": _INT,
            "tag": _TEXT,
            "outer_html": _TEXT,
            "candidates": _ELEMENT_CANDIDATES_TYPE,
        }
    )
)


def _extract_page_elements(markup: str, root: Place) -> list[tuple]:
    closed_html, texts = close_elements(markup, root)
    candidates = defaultdict(list)
    for html_ord, (text, tag, start, end) in enumerate(texts, 1):
        candidates[start, end, tag].append((html_ord, text))
    elements = sorted(
        candidates,
        key=lambda element: (element[0], -element[1], element[2] != DOCUMENT),
    )

    references, ancestors = defaultdict(list), []
    for element_no, (start, end, _) in enumerate(elements, 1):
        while ancestors and ancestors[-1][1] <= start:
            ancestors.pop()
        if ancestors and end - start > MAX_INLINE_BYTES:
            references[ancestors[-1][0]].append((element_no, start, end))
        ancestors.append((element_no, end))

    def render_element(element_no: int, start: int, end: int) -> bytes:
        fragments = []
        for child_no, child_start, child_end in references[element_no]:
            fragments += [
                closed_html[start:child_start],
                b"<!--element %d-->" % child_no,
            ]
            start = child_end
        return b"".join([*fragments, closed_html[start:end]])

    return [
        (
            element_no,
            tag,
            render_element(element_no, start, end),
            candidates[start, end, tag],
        )
        for element_no, (start, end, tag) in enumerate(elements, 1)
    ]


@arrow_batch_udf(_ELEMENTS_TYPE)
def _extract_elements(content_html: pa.Array) -> pa.Array:
    return pa.array(
        [
            _extract_page_elements(*page)
            for page in iter_with_shared_root(iter_strings(content_html))
        ],
        _ELEMENTS_TYPE,
    )


@arrow_batch_udf(pa.list_(_TEXT))
def _cut_elements(content_html: pa.Array, cand_ords: pa.Array) -> pa.Array:
    """Return the full enclosing element of each selected candidate on a page, or null for XHR candidates."""
    outer_html = []
    for page, selected_ords in zip(
        iter_with_shared_root(iter_strings(content_html)), cand_ords.to_pylist()
    ):
        closed_html, texts = close_elements(*page)
        outer_html.append(
            [
                closed_html[slice(*texts[n - 1][2:])] if n <= len(texts) else None
                for n in selected_ords
            ]
        )
    return pa.array(outer_html, pa.list_(_TEXT))


def extract_candidate_elements(pages: DataFrame) -> DataFrame:
    """Return one row per element that directly contains HTML ``candidates``, with ``element_no`` in document order.

    ``outer_html`` is the element with all its end tags. A large nested element that has its own row is replaced by
    ``<!--element N-->``. This avoids truncation and keeps the output linear in page size at any nesting depth.
    """
    return pages.select(*PAGE_KEYS, F.inline(_extract_elements("content_html")))


def build_candidate_review(
    pages: DataFrame, score_fn: Callable[[DataFrame], DataFrame], k: int
) -> DataFrame:
    """Return the top ``k`` candidates per page, using ``score_fn`` to map pages to candidates with a ``proba``.

    Each candidate includes its enclosing element or JSON path, and ``is_match`` flags whether it is the user's price.
    Rankings are joined to their pages first, so only the elements in the output are extracted.
    """
    pages = with_user_price(pages).selectExpr(
        "id AS raw_data_id", "url", "price_user_clean", "content_html", "xhrs"
    )
    entry = F.struct(
        "place", "cand_ord", "value_clean", "proba", "value_raw", "json_path"
    )
    ranked = rank_candidates(score_fn(pages), PAGE_KEYS, k, "cand_ord")
    rankings = ranked.groupBy(*PAGE_KEYS).agg(F.collect_list(entry).alias("best"))
    # Force a sort-merge join: pages compress so well that Spark may underestimate their size and broadcast them.
    joined = pages.join(rankings.hint("merge"), list(PAGE_KEYS))
    elements = _cut_elements("content_html", "best.cand_ord").alias("outer_html")
    return joined.select(
        *PAGE_KEYS, "url", "price_user_clean", F.inline(F.arrays_zip("best", elements))
    ).select(
        *PAGE_KEYS,
        "url",
        "best.place",
        "best.value_clean",
        "best.proba",
        price_match(F.col("best.value_clean"), F.col("price_user_clean")).alias(
            "is_match"
        ),
        "best.value_raw",
        "outer_html",
        "best.json_path",
    )
