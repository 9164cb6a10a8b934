"""Extract price candidates from pages.

HTML and JSON parsing runs in Python over Arrow batches and requires no shuffle. Only the two source columns are
sent to the Python worker; all other page columns stay in the JVM.
"""

from collections.abc import Callable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesift.functions.evaluation import arrow_batch_udf, once, release_freed_memory
from pricesift.functions.json_decoding import make_decoder
from pricesift.functions.numbers import to_indicator
from pricesift.functions.prices import parse_price
from pricesift.functions.signals import has_euro_or_dollar
from pricesift.functions.text import null_to_empty, text_length
from pricesift.operators.markup import find_digit_texts, iter_with_shared_root
from pricesift.operators.responses import extract_price_leaves

HTML = "html"
XHRS = "xhrs"
# Candidates use far more memory as Python objects than in Arrow, so flush the buffer to Arrow at this size.
CANDIDATES_PER_PACK = 4096

_TEXT, _INT = pa.string(), pa.int32()
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "value_raw": _TEXT,
            "tag": _TEXT,
            "css_class": _TEXT,
            "depth": _INT,
            "json_path": _TEXT,
        }
    )
)


def iter_strings(column: pa.Array) -> Iterator[str]:
    """Iterate over a string column, mapping null to ''. Invalid UTF-8, which Spark allows, is replaced."""
    return (
        (value.as_py() or b"").decode(errors="replace")
        for value in column.cast(pa.large_binary())
    )


def _to_list_array(candidates: list[tuple], offsets: list[int]) -> pa.Array:
    fields = list(_CANDIDATES_TYPE.value_type)
    columns = [
        pa.array(list(map(itemgetter(index), candidates)), field.type)
        for index, field in enumerate(fields)
    ]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, fields=fields)
    )


@arrow_batch_udf(_CANDIDATES_TYPE)
def find_candidates(content_html: pa.Array, xhrs: pa.Array) -> pa.Array:
    """Return an array of candidates per page: HTML candidates first, then those from JSON responses."""
    release_freed_memory()
    decoder = make_decoder()
    chunks, buffer, offsets = [], [], [0]
    for (markup, root), responses in zip(
        iter_with_shared_root(iter_strings(content_html)), iter_strings(xhrs)
    ):
        if markup:
            buffer += [
                (text, node.tag, node.css_class, node.depth, None)
                for text, node in find_digit_texts(markup, root)
            ]
        if responses:
            buffer += [
                (text, None, None, None, path)
                for text, path in extract_price_leaves(responses, decoder)
            ]
        offsets.append(len(buffer))
        if len(buffer) >= CANDIDATES_PER_PACK:
            chunks.append(_to_list_array(buffer, offsets))
            buffer, offsets = [], [0]
    return pa.concat_arrays([*chunks, _to_list_array(buffer, offsets)])


def candidate_source(candidate: Column) -> Column:
    """Return the source of a ``find_candidates`` element: ``html`` or ``xhrs``."""
    return F.when(candidate["json_path"].isNull(), HTML).otherwise(XHRS)


def extract_candidates(
    pages: DataFrame, sources: tuple[str, ...] = (HTML, XHRS)
) -> DataFrame:
    """Explode pages into one row per price-like text, with its 1-based position in ``cand_ord``.

    Adds ``source``, ``value_raw`` and location columns: ``tag``, ``css_class`` and ``depth`` for HTML,
    ``json_path`` for responses. All page columns except ``content_html`` and ``xhrs`` are preserved.
    """
    content_html = F.col("content_html") if HTML in sources else F.lit("")
    xhrs = F.col("xhrs") if XHRS in sources else F.lit("")
    passthrough_cols = [
        name for name in pages.columns if name not in ("content_html", "xhrs")
    ]
    exploded = pages.select(
        *passthrough_cols,
        F.posexplode(find_candidates(content_html, xhrs)).alias("_index", "_candidate")
    )
    return exploded.select(
        *passthrough_cols,
        (F.col("_index") + 1).alias("cand_ord"),
        candidate_source(F.col("_candidate")).alias("source"),
        "_candidate.*"
    )


def model_inputs(get_field: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Return a candidate's model inputs other than its value, with defaults for JSON candidates.

    ``get_field`` resolves a field by name. It reads top-level columns by default; override it for array elements.
    """
    return {
        "depth": F.coalesce(get_field("depth"), F.lit(-1)),
        "tag": null_to_empty(get_field("tag")),
        "css_len": text_length(get_field("css_class")),
        "has_currency": to_indicator(has_euro_or_dollar(get_field("value_raw"))),
    }


def extract_numeric_candidates(pages: DataFrame) -> DataFrame:
    """Extract candidates that parse as numbers, adding the parsed ``value_clean`` and the ``model_inputs``."""
    parsed = extract_candidates(pages).withColumn(
        "value_clean", once(parse_price("value_raw"))
    )
    return parsed.filter(F.col("value_clean").isNotNull()).withColumns(model_inputs())


def with_candidate_lists(pages: DataFrame, **extra_cols: Column) -> DataFrame:
    """Add a ``candidates`` array of each page's numeric candidates, with ``cand_ord`` and ``value_clean`` fields.

    For page-level computations, this avoids the shuffle needed to regroup exploded candidates.
    ``extra_cols`` are also added, and any UDFs they use share the same round trip to the Python worker.
    """

    def parse_candidate(candidate: Column, index: Column) -> Column:
        return candidate.withField("cand_ord", index + 1).withField(
            "value_clean", parse_price(candidate["value_raw"])
        )

    candidates = F.transform(find_candidates("content_html", "xhrs"), parse_candidate)
    numeric_candidates = F.filter(
        candidates, lambda candidate: candidate["value_clean"].isNotNull()
    )
    added = F.struct(
        numeric_candidates.alias("candidates"),
        *(column.alias(name) for name, column in extra_cols.items())
    )
    return (
        pages.withColumn("_added", once(added))
        .select("*", "_added.*")
        .drop("_added", "content_html", "xhrs")
    )
