"""Read and write page exports in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.functions.numbers import finite, plain_decimal
from pricesift.functions.prices import parse_price
from pricesift.functions.text import WHITESPACE_PATTERN
from pricesift.functions.times import from_epoch_millis
from pricesift.operators.json_text import Member, with_json_members
from pricesift.operators.page_versions import EXPORT_VERSION_COLUMNS
from pricesift.sources.tables import TABLE_SCHEMAS, to_ddl
from pricesift.sources.text_lines import StampedLines

STATUS_OK = "ok"
QUARANTINE_COLUMNS = (*EXPORT_VERSION_COLUMNS, "status", "line")
# The export schema adds the parsed user price to the page schema and stores the capture time in epoch milliseconds.
EXPORTED_PAGE_COLUMNS = TABLE_SCHEMAS["raw_data"] | {
    "created_at": "bigint",
    "price_user_clean": "double",
}
# Spark pads part file numbers to five digits, so beyond this count the files would not sort correctly by name.
_MAX_ORDERED_FILES = 100_000


def order_by_capture_time(pages_df: DataFrame) -> DataFrame:
    """Range-partition and sort pages so that output files, in name order, are sorted by ``created_at``, nulls last.

    Including ``id`` in the key lets pages with equal or null timestamps span multiple files, which avoids skew.
    """
    sort_keys = (F.asc_nulls_last("created_at"), F.asc("id"))
    too_many_files = (
        int(pages_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_ORDERED_FILES
    )
    partition_args = [_MAX_ORDERED_FILES] if too_many_files else []
    return pages_df.repartitionByRange(
        *partition_args, *sort_keys
    ).sortWithinPartitions(*sort_keys)


def write_export(pages_df: DataFrame, folder: str) -> DataFrame:
    """Write pages with parsed prices as JSON Lines and return a DataFrame over the written files."""
    pages_df.withColumn("created_at", F.unix_millis("created_at")).write.json(
        folder, ignoreNullFields=False
    )
    written_df = pages_df.sparkSession.read.schema(to_ddl(EXPORTED_PAGE_COLUMNS)).json(
        folder, mode="FAILFAST"
    )
    return written_df.withColumn("created_at", F.timestamp_millis("created_at"))


def open_exports(spark: SparkSession, location: str) -> StampedLines:
    """Open the exports at ``location``, identified by ``export_id``."""
    return StampedLines(spark, location, "export_id")


# Page fields with their declared types, plus the alternative encodings that three of them have in exports.
_JSON_FIELDS = {
    name: Member(name, data_type)
    for name, data_type in TABLE_SCHEMAS["raw_data"].items()
} | {
    "created_at": Member("created_at", "bigint"),
    "price_number": Member("price_user", "double"),
    "nested_xhrs": Member("xhrs", nested=True),
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse export lines and assign each a ``status``: ``ok``, ``blank``, ``bad_json`` or ``bad_id``.

    A line is ``ok`` if it is a single JSON object with an integer id. These rows get the page fields, which are null
    if missing or of the wrong type; only the other rows keep the raw ``line``. ``price_user_clean`` is the numeric
    user price, and ``xhrs_form`` records whether the XHR responses were encoded as ``nested`` JSON or as ``text``.
    """
    page, line = F.col("_page"), F.col("line")
    is_valid = page["id"].isNotNull()
    numeric_price = finite(page["price_number"])
    fields = {name: page[name] for name in TABLE_SCHEMAS["raw_data"]} | {
        "xhrs": F.coalesce(page["nested_xhrs"], page["xhrs"]),
        "price_user": F.coalesce(plain_decimal(numeric_price), page["price_user"]),
        "created_at": from_epoch_millis(page["created_at"]),
        "price_user_clean": F.coalesce(numeric_price, parse_price(page["price_user"])),
        "xhrs_form": F.when(page["nested_xhrs"].isNotNull(), "nested").when(
            page["xhrs"].isNotNull(), "text"
        ),
    }
    status = (
        F.when(is_valid, STATUS_OK)
        .when(line.rlike(rf"^{WHITESPACE_PATTERN}*+\z"), "blank")
        .when(page.isNull(), "bad_json")
    )
    return with_json_members(lines, "line", "_page", _JSON_FIELDS).select(
        *EXPORT_VERSION_COLUMNS,
        *(F.when(is_valid, value).alias(name) for name, value in fields.items()),
        status.otherwise("bad_id").alias("status"),
        F.when(~is_valid, line).alias("line"),
    )


def accepted_pages(lines: DataFrame) -> DataFrame:
    """Parse export lines and return only the pages with status ``ok``."""
    return parse_lines(lines).filter(F.isnotnull("id")).drop("status", "line")
