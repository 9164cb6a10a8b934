"""Map URLs to shops and encode shops as model features."""

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesift.functions.text import null_to_empty, url_domain
from pricesift.operators.ordering import with_row_index
from pricesift.operators.skew import join_lookup


def domain_or_empty() -> Column:
    """Return the ``domain`` of ``url`` as a grouping key, or '' if the URL has no domain."""
    return null_to_empty(url_domain("url")).alias("domain")


def build_shop_lookup(shops: DataFrame) -> DataFrame:
    """Map each known ``domain`` to its ``shop_id``, keeping the lowest ID for duplicate domains."""
    return (
        shops.filter(F.col("domain") != "")
        .groupBy("domain")
        .agg(F.min("id").alias("shop_id"))
    )


def with_shop(rows: DataFrame, shops: DataFrame) -> DataFrame:
    """Add the ``domain`` of each row's ``url`` and its ``shop_id`` (null if unknown)."""
    return join_lookup(
        rows.withColumn("domain", url_domain("url")),
        build_shop_lookup(shops),
        ["domain"],
    )


def with_shop_id(domain_metrics: DataFrame, shops: DataFrame) -> DataFrame:
    """Add ``shop_id`` (null if unknown) as the second column of a table with one row per ``domain``."""
    metric_cols = domain_metrics.drop("domain").columns
    return domain_metrics.join(build_shop_lookup(shops), "domain", "left").select(
        "domain", "shop_id", *metric_cols
    )


def shop_encoding(rows: DataFrame, shops: DataFrame) -> DataFrame:
    """Return each distinct ``shop_id`` in ``rows`` with its ``domain``, ``shop_index`` and the ``shop_count``.

    Indexes are 0-based and assigned per domain in sorted order. Missing and unknown shops share the domain ''.
    """
    known_shops = shops.select(F.col("id").alias("shop_id"), "domain")
    used_shops = (
        rows.select("shop_id")
        .distinct()
        .join(known_shops, "shop_id", "left")
        .withColumn("domain", null_to_empty("domain"))
    )
    indexed_domains = with_row_index(
        used_shops.select("domain").distinct(), ["domain"], "shop_index"
    )
    return used_shops.join(indexed_domains, "domain").select(
        "shop_id",
        "domain",
        F.col("shop_index").cast("int"),
        indexed_domains.agg(F.count("*").cast("int")).scalar().alias("shop_count"),
    )


def with_shop_index(rows: DataFrame, encoding: DataFrame) -> DataFrame:
    """Add the columns of a stored ``shop_encoding``, with nulls for unseen shops."""
    join_keys = {"_has_shop": F.isnotnull("shop_id"), "_shop": F.zeroifnull("shop_id")}
    return join_lookup(
        rows.withColumns(join_keys),
        encoding.withColumns(join_keys).drop("shop_id"),
        list(join_keys),
    ).drop(*join_keys)


def build_domain_encoding(
    rows: DataFrame, min_rows: int = 1, max_domains: int | None = None
) -> DataFrame:
    """Assign a 0-based ``shop_index``, in sorted order, to each ``domain`` with at least ``min_rows`` rows.

    If ``max_domains`` is set, keep only that many of the most frequent domains, breaking ties by domain name.
    """
    domain_counts = (
        rows.filter(F.isnotnull("domain"))
        .groupBy("domain")
        .count()
        .filter(F.col("count") >= min_rows)
    )
    if max_domains is not None and domain_counts.count() > max_domains:
        ranked = with_row_index(
            domain_counts.withColumn("count", -F.col("count")),
            ["count", "domain"],
            "place",
        )
        domain_counts = ranked.filter(F.col("place") < max_domains)
    return with_row_index(domain_counts, ["domain"], "shop_index").select(
        "domain", F.col("shop_index").cast("int")
    )


def with_shop_one_hot(
    rows: DataFrame, encoding: DataFrame, join_key: str = "shop_id"
) -> DataFrame:
    """Add ``shop_one_hot``, a sparse vector with an entry per ``shop_index``; it is all zeros for an unseen shop.

    ``join_key`` is ``shop_id`` for a stored ``shop_encoding``, or ``domain`` for stored ``build_domain_encoding`` output.
    """
    encoder = OneHotEncoder(
        inputCol="shop_index", outputCol="shop_one_hot", handleInvalid="keep"
    ).fit(encoding)
    indexed = (
        with_shop_index(rows, encoding)
        if join_key == "shop_id"
        else join_lookup(rows, encoding, [join_key])
    )
    return encoder.transform(indexed.fillna({"shop_index": -1}))
