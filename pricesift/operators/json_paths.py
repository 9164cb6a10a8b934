"""Flatten JSON of unknown schema in the JVM with a recursive CTE, and profile the resulting paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.functions.evaluation import once
from pricesift.functions.prices import parse_price, price_match
from pricesift.operators.shops import domain_or_empty

# Without these settings, Spark rejects JSON with duplicate keys and aborts a recursive CTE after a million rows.
WALK_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.cteRecursionRowLimit": "-1",
}
PARSER_LIMIT_MESSAGE = "JSON beyond the limits of Spark's parser"
# Safe limits for Spark's parser: nesting depth, and the length in characters of a number, a key and a document.
_DEEPEST = 999
_LONGEST_NUMBER = 1000
_LONGEST_KEY = 50_000
_LONGEST_TEXT = 2**24
# Each CTE iteration runs a Spark job with a shuffle, so expand several nesting levels per iteration.
LEVELS_PER_ITERATION = 8
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

_EXPAND_LEVEL_SQL = """
SELECT owner, path || CASE WHEN pos IS NULL THEN '' ELSE coalesce('.' || key, '[]') END AS path,
       coalesce(value, node) AS node, pos IS NULL AS is_end
FROM ({above}), LATERAL variant_explode_outer(node)
"""
# A variant's metadata holds every key in its document, so cast completed leaves to plain strings.
_END_ITERATION_SQL = """
SELECT owner, path, if(is_end, NULL, node) AS node,
       if(is_end, schema_of_variant(node), NULL) AS kind, if(is_end, try_cast(node AS STRING), NULL) AS value
FROM ({above})
"""
_WALK_SQL = """
WITH RECURSIVE walk MAX RECURSION LEVEL {rounds} AS ({first_round} UNION ALL {next_round})
SELECT owner.*, substring(path, if(startswith(path, '.'), 2, 1)) AS json_path,
       CASE WHEN kind IN ('STRING', 'BOOLEAN') THEN lower(kind) WHEN kind = 'VOID' THEN 'null' ELSE 'number' END
           AS value_type,
       value
FROM walk
WHERE NOT startswith(kind, 'OBJECT') AND NOT startswith(kind, 'ARRAY')
"""


def _build_iteration_sql(query: str) -> str:
    for _ in range(LEVELS_PER_ITERATION):
        query = _EXPAND_LEVEL_SQL.format(above=query)
    return _END_ITERATION_SQL.format(above=query)


def _exceeds_parser_limits(text: Column) -> Column:
    """Check whether ``text`` exceeds the parser's limits, regardless of whether it is valid JSON."""

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc["depth"] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.struct(
            depth.alias("depth"), F.greatest(depth, acc["deepest"]).alias("deepest")
        )

    masked_text = F.regexp_replace(text, _JSON_STRING_PATTERN, '""')
    initial_state = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("deepest"))
    strings = F.regexp_extract_all(text, F.lit(rf"{_JSON_STRING_PATTERN}\s*+:?"), 0)
    return (
        (F.length(text) > _LONGEST_TEXT)
        | masked_text.rlike(rf"(?<![\d.])[\d.][-+.\deE]{{{_LONGEST_NUMBER - 1}}}")
        | F.exists(
            strings,
            lambda string: string.endswith(":") & (F.length(string) > _LONGEST_KEY),
        )
        | (
            F.aggregate(
                F.regexp_extract_all(masked_text, F.lit(r"[\[\]{}]"), 0),
                initial_state,
                track_depth,
            )["deepest"]
            > _DEEPEST
        )
    )


def _roots(df: DataFrame, json_col: str) -> DataFrame:
    """Parse each valid document into a variant ``node``, with the other columns in an ``owner`` struct."""
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the text in an array with its
    # checksum, which is the second element only if the text is exactly one value.
    text = F.col(json_col)
    checksum = F.xxhash64(json_col)
    owner = F.struct(*df.drop(json_col).columns)
    pair = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    is_single_value = F.try_variant_get("_pair", "$[1]", "bigint") == checksum
    limit_error = F.raise_error(
        F.concat(F.lit(f"{PARSER_LIMIT_MESSAGE} in "), F.to_json(owner))
    )
    node = F.when(is_single_value, F.try_variant_get("_pair", "$[0]", "variant")).when(
        _exceeds_parser_limits(text), limit_error
    )
    parsed = df.filter(text != "").withColumn("_pair", once(pair))
    return parsed.select(owner.alias("owner"), once(node).alias("node")).filter(
        "node IS NOT NULL"
    )


def explode_json_leaves(df: DataFrame, json_col: str) -> DataFrame:
    """Return one row per leaf of ``json_col``, with the other columns, ``json_path``, ``value_type`` and ``value``.

    Paths are dot-separated keys, with ``[]`` for any array index. The type is ``string``, ``number``, ``boolean``
    or ``null``, and the value is a string. Nulls, invalid JSON and empty containers produce no rows. For duplicate
    keys, the last value is kept.

    Results are never truncated. A potentially valid document that exceeds the parser's limits (e.g. 1,000 levels)
    fails the query with an error that lists the row's other columns. The session must have ``WALK_SETTINGS`` set.
    """
    spark = df.sparkSession
    if missing_settings := [
        f"{key}={value}"
        for key, value in WALK_SETTINGS.items()
        if spark.conf.get(key) != value
    ]:
        raise InputError(
            f"Walking JSON needs a session with {' and '.join(missing_settings)}."
        )
    statement = _WALK_SQL.format(
        rounds=_DEEPEST // LEVELS_PER_ITERATION + 2,
        first_round=_build_iteration_sql("SELECT owner, '' AS path, node FROM {roots}"),
        next_round=_build_iteration_sql(
            "SELECT owner, path, node FROM walk WHERE node IS NOT NULL"
        ),
    )
    return spark.sql(statement, roots=_roots(df, json_col))


def extract_leaves_with_prices(pages: DataFrame) -> DataFrame:
    """Explode responses into JSON leaves with a parsed ``number`` and the page's ``id``, ``domain`` and ``price``."""
    price = once(parse_price("price_user")).alias("price")
    leaves = explode_json_leaves(
        pages.select("id", domain_or_empty(), price, "xhrs"), "xhrs"
    )
    value_type = F.col("value_type")
    value = F.col("value")
    number = F.when(value_type == "number", value.cast("double")).when(
        value_type == "string", parse_price(value)
    )
    return leaves.withColumn("number", once(number))


def profile_json_paths(pages: DataFrame) -> DataFrame:
    """Count response leaves and distinct pages per ``domain``, ``json_path`` and ``value_type``.

    ``matched_pages`` counts pages where such a leaf matches the user's price, as a number or a price string. A path
    that matches on nearly all of a shop's pages can be used to extract its prices without a model.
    """
    group_keys = "domain", "json_path", "value_type"
    matched = F.bool_or(price_match(F.col("number"), F.col("price"))).alias("matched")
    by_page = (
        extract_leaves_with_prices(pages)
        .groupBy(*group_keys, "id")
        .agg(F.count("*").alias("leaves"), matched)
    )
    return by_page.groupBy(*group_keys).agg(
        F.sum("leaves").alias("leaf_count"),
        F.count("*").alias("page_count"),
        F.count_if("matched").alias("matched_pages"),
    )
