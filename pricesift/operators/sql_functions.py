"""Spark SQL functions for price extraction.

After ``register_functions(spark)``::

    SELECT url_domain(url), cand_ord, value_raw, price_match(parse_price(value_raw), parse_price(price_user))
    FROM raw_data, LATERAL price_candidates(content_html, xhrs)

A lateral join to a Python UDTF drops input rows that produce no output, even when written as a left join. Join
the result back to the input to keep them.
"""

from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pricesift.functions.evaluation import to_sql_expression
from pricesift.functions.json_decoding import make_decoder
from pricesift.functions.prices import parse_price, price_match
from pricesift.functions.text import url_domain
from pricesift.operators.candidates import HTML, XHRS
from pricesift.operators.markup import find_digit_texts, iter_with_shared_root
from pricesift.operators.responses import extract_price_leaves

_CANDIDATE_SCHEMA = "cand_ord int, source string, value_raw string, tag string, css_class string, depth int, json_path string"
# Column functions registered in SQL under their Python names, mapped to their SQL parameter lists.
_SCALAR_FUNCTIONS = {
    parse_price: "text string",
    price_match: "value double, price double",
    url_domain: "url string",
}


class PriceCandidates:
    """UDTF that yields the ``extract_candidates`` rows for one page. Each instance is reused for a whole task."""

    def __init__(self):
        self._decoder, self._markup = make_decoder(), ""
        self._roots = iter_with_shared_root(iter(lambda: self._markup, None))

    def eval(
        self, content_html: str | None = None, xhrs: str | None = None
    ) -> Iterator[tuple]:
        """Yield candidates from the HTML, then from the JSON responses. Either argument may be null or omitted."""
        self._markup = content_html or ""
        candidates = [
            (HTML, text, node.tag, node.css_class, node.depth, None)
            for text, node in find_digit_texts(*next(self._roots))
        ]
        if xhrs:
            candidates += [
                (XHRS, text, None, None, None, path)
                for text, path in extract_price_leaves(xhrs, self._decoder)
            ]
        return (
            (cand_ord, *candidate) for cand_ord, candidate in enumerate(candidates, 1)
        )


def register_functions(spark: SparkSession) -> None:
    """Register ``price_candidates``, ``parse_price``, ``price_match`` and ``url_domain`` as session SQL functions.

    Only the table function runs in Python, over Arrow batches. The others are inlined into the query plan.
    """
    table_function = F.udtf(
        PriceCandidates, returnType=_CANDIDATE_SCHEMA, useArrow=True
    )
    spark.udtf.register("price_candidates", table_function.asDeterministic())
    for function, parameters in _SCALAR_FUNCTIONS.items():
        arguments = spark.createDataFrame([], parameters)
        body = to_sql_expression(arguments, function(*map(F.col, arguments.columns)))
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {function.__name__}({parameters}) RETURN {body}"
        )
