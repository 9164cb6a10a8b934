"""Parse hyperparameter search results whose pretty-printed parameters span any number of lines.

A record runs from one header line to the next. It contains a result if one of its lines ends in a closing brace and is
followed by the three metric lines. Record boundaries are found from header and closing lines alone: a running maximum
assigns each closing line the line number of its preceding header. Only then are the lines in between joined in. This
avoids collecting a whole log or an unterminated record in one task, and is independent of input file splits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesift.operators.ordering import with_preceding_max, with_group_row_number
from pricesift.operators.tuning_logs import LINE_KEYS, METRICS, extract_block_lines

_HEADER_PATTERN = r"✅ Model: (\w+), Params: (?=\{)"


def _find_boundary_lines(lines: DataFrame) -> DataFrame:
    """Return header lines and closing lines, the latter with their result's ``metrics``. A line may be both."""
    line = F.col("line")
    brace_lines = lines.filter(line.contains("✅") | line.endswith("}"))
    brace_lines = brace_lines.select(
        *LINE_KEYS,
        line.rlike(_HEADER_PATTERN).alias("opens"),
        line.endswith("}").alias("closes"),
    )
    metric_lines = extract_block_lines(lines).filter("offset > 0").drop("header")
    markers = brace_lines.unionByName(metric_lines, allowMissingColumns=True).groupBy(
        *LINE_KEYS
    )
    markers = markers.agg(
        F.bool_or("opens").alias("opens"),
        F.bool_or("closes").alias("closes"),
        *(
            F.max(F.when(F.col("offset") == offset, F.col("metric"))).alias(name)
            for offset, name in enumerate(METRICS, 1)
        ),
    )
    is_complete = F.col("closes") & F.forall(
        F.array(*METRICS), lambda metric: metric.isNotNull()
    )
    boundaries = markers.select(
        *LINE_KEYS, "opens", F.when(is_complete, F.struct(*METRICS)).alias("metrics")
    )
    return boundaries.filter("opens OR metrics IS NOT NULL")


def find_record_boundaries(lines: DataFrame) -> DataFrame:
    """Return the ``log_id``, ``first`` and ``last`` parameter line numbers, and metrics of each record with a result."""
    boundaries = _find_boundary_lines(lines).withColumn(
        "header", F.when(F.col("opens"), F.struct(*LINE_KEYS))
    )
    forward_filled = with_preceding_max(
        boundaries, LINE_KEYS, "header", "before"
    ).withColumn("header", F.coalesce("header", "before"))
    closing_lines = forward_filled.filter(
        "metrics IS NOT NULL AND header.log_id = log_id"
    )
    first_closing_line = F.min(
        F.struct(F.col("line_no").alias("last"), "metrics")
    ).alias("closing")
    records = closing_lines.groupBy(
        "log_id", F.col("header.line_no").alias("first")
    ).agg(first_closing_line)
    return records.select("log_id", "first", "closing.last", "closing.metrics.*")


def parse_multiline_results(lines: DataFrame) -> DataFrame:
    """Parse numbered log lines into results with ``log_id``, ``result_no``, ``model_name``, ``params`` and metrics.

    ``params`` spans the opening to the closing brace, with lines joined by newlines. Results are numbered from 1
    within each log, in line order. Truncated records and records with missing lines are dropped without affecting
    other records. Repeated lines are deduplicated.
    """
    expected_lines = find_record_boundaries(lines).withColumn(
        "line_no", F.explode(F.sequence("first", "last"))
    )
    sorted_lines = F.sort_array(F.collect_set(F.struct("line_no", "line")))[
        "line"
    ].alias("lines")
    records = expected_lines.join(
        lines.select(*LINE_KEYS, "line"), list(LINE_KEYS)
    ).groupBy("log_id", "first", "last", *METRICS)
    complete_records = records.agg(sorted_lines).filter(
        "size(lines) = last - first + 1"
    )
    text = F.array_join("lines", "\n")
    results = complete_records.select(
        "log_id",
        "first",
        F.regexp_extract(text, _HEADER_PATTERN, 1).alias("model_name"),
        F.split(text, _HEADER_PATTERN, 2)[1].alias("params"),
        *METRICS,
    )
    numbered = with_group_row_number(results, "log_id", ["first"], "result_no")
    return numbered.select("log_id", "result_no", "model_name", "params", *METRICS)
