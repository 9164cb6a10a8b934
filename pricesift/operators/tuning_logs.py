"""Parse hyperparameter search console logs into progress updates and typed results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricesift.functions.evaluation import once
from pricesift.functions.text import first_match, null_to_empty

LINE_KEYS = ("log_id", "line_no")

# The log format. A result is a header line followed by one line for each metric, in this order.
PROGRESS_PATTERN = (
    r"(?d)Tuning (\w+):\s+(\d+)%\|.*?\|\s*(\d+)/(\d+)\s*\[(.+?)<(.+?),\s*(.*?)\]"
)
RESULT_HEADER_PATTERN = r"(?d)✅ Model: (\w+), Params: (\{.*\})$"
METRIC_LABELS = {
    "top3_accuracy": "▶ Top-3 Accuracy: ",
    "accuracy": "▶ Accuracy: ",
    "f1_score": "▶ F1 Score: ",
}
METRICS = tuple(METRIC_LABELS)
LINES_PER_BLOCK = 1 + len(METRICS)

# Literals supported in result parameters. Possessive quantifiers prevent the regex engine from backtracking or
# recursing, regardless of line length.
_DECIMAL_PATTERN = r"(?:\d++\.?\d*+|\.\d++)"
_INTEGER_PATTERN = r"[+-]?\d++"
_NUMBER_PATTERN = rf"[+-]?{_DECIMAL_PATTERN}(?:[eE]{_INTEGER_PATTERN})?"
_QUOTED_STRING_PATTERN = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_INTEGER_LIST_PATTERN = (
    rf"\s*+(?:{_INTEGER_PATTERN}(?:\s*+,\s*+{_INTEGER_PATTERN})*+\s*+,?\s*+)?"
)
_BRACKETED_LIST_PATTERN = (
    rf"(?:\({_INTEGER_LIST_PATTERN}\)|\[{_INTEGER_LIST_PATTERN}\])"
)
_VALUE_PATTERN = rf"(?:{_QUOTED_STRING_PATTERN}|{_NUMBER_PATTERN}|None|True|False|{_BRACKETED_LIST_PATTERN})"


def _extract_groups(text_col: str, pattern: str, num_groups: int) -> Column:
    """Extract capture groups in a single match, or just the text if unmatched. ``pattern`` must cover the whole text."""
    # A newline is a safe delimiter because neither progress bars nor result parameters can contain one.
    return once(
        F.split(
            F.regexp_replace(
                text_col, pattern, "\n".join(f"${n + 1}" for n in range(num_groups))
            ),
            "\n",
        )
    )


def elapsed_minutes(text: Column) -> Column:
    """Convert ``hours:minutes:seconds`` to minutes. Return 0 for any other format, including ``mm:ss``."""
    hours, minutes, seconds = (
        F.split_part(text, F.lit(":"), F.lit(position)).cast("double")
        for position in (1, 2, 3)
    )
    return F.when(
        text.rlike(r"^\d+:\d+:\d+\z"), hours * 60 + minutes + seconds / 60
    ).otherwise(0.0)


def parse_progress_updates(lines: DataFrame) -> DataFrame:
    """Return one row per logged progress bar. A line may contain several."""
    bar_lines = (
        lines.filter(F.col("line").contains("Tuning "))
        .select(*LINE_KEYS, "line")
        .distinct()
    )
    bars = bar_lines.select(
        *LINE_KEYS,
        F.posexplode(F.regexp_extract_all("line", F.lit(PROGRESS_PATTERN), 0)).alias(
            "index", "bar"
        ),
    )
    model, percent, step, total_steps, elapsed, remaining, speed = (
        F.get("groups", index) for index in range(7)
    )
    return bars.withColumn(
        "groups", _extract_groups("bar", PROGRESS_PATTERN, 7)
    ).select(
        *LINE_KEYS,
        (F.col("index") + 1).alias("match_no"),
        model.alias("model_name"),
        percent.try_cast("int").alias("percent_done"),
        step.try_cast("int").alias("current_step"),
        total_steps.try_cast("int").alias("total_steps"),
        elapsed_minutes(elapsed).alias("elapsed_minutes"),
        remaining.alias("remaining"),
        speed.alias("speed"),
    )


def extract_block_lines(lines: DataFrame) -> DataFrame:
    """Extract header and metric lines, keyed by the ``line_no`` at which their result block would start.

    ``offset`` is 0 for a header, whose text is in ``header``, and 1 to 3 for the ``metric`` lines.
    """
    line = F.col("line")
    offset = F.when(line.contains("✅") & line.rlike(RESULT_HEADER_PATTERN), 0)
    for metric_offset, label in enumerate(METRIC_LABELS.values(), 1):
        offset = offset.when(
            line.startswith(label) & line.rlike(rf"^{label}{_DECIMAL_PATTERN}\z"),
            metric_offset,
        )
    is_header = F.col("offset") == 0
    return (
        lines.withColumn("offset", once(offset))
        .filter(F.col("offset").isNotNull())
        .select(
            "log_id",
            F.try_subtract("line_no", "offset").alias("line_no"),
            "offset",
            F.when(is_header, line).alias("header"),
            F.when(~is_header, F.substring_index(line, " ", -1).cast("double")).alias(
                "metric"
            ),
        )
    )


def assemble_blocks(block_lines: DataFrame) -> DataFrame:
    """Assemble ``extract_block_lines`` output into results, keeping only blocks with all four lines.

    Grouping by key rather than row order distributes logs of any length evenly and deduplicates repeated lines.
    """
    metrics = (
        F.max(F.when(F.col("offset") == offset, F.col("metric"))).alias(name)
        for offset, name in enumerate(METRICS, 1)
    )
    complete = (
        block_lines.groupBy(*LINE_KEYS)
        .agg(F.max("header").alias("header"), *metrics)
        .dropna()
    )
    parsed = complete.withColumn(
        "groups", _extract_groups("header", f"^(?s:.*?){RESULT_HEADER_PATTERN}", 2)
    )
    return parsed.selectExpr(
        *LINE_KEYS, "groups[0] AS model_name", "groups[1] AS params", *METRICS
    )


def parse_result_blocks(lines: DataFrame) -> DataFrame:
    """Return one row per complete four-line result, with its model, raw parameter string and three metrics."""
    return assemble_blocks(extract_block_lines(lines))


def _parse_string(value: Column) -> Column:
    return null_to_empty(first_match(value, r"""(?s)^['"](.*).\z""", 1))


def _parse_number(value: Column) -> Column:
    return F.when(value.rlike(r"^[-+.\d]"), value.cast("double")).otherwise(0.0)


def _parse_integer(value: Column) -> Column:
    return F.zeroifnull(
        first_match(value, rf"^{_INTEGER_PATTERN}\z").try_cast("bigint")
    )


def _parse_layer_sizes(value: Column) -> Column:
    """Normalise a tuple or list of layer sizes to Python's repr format: ``(96, 48)``, ``(48,)`` or ``[48]``."""
    compact = F.regexp_replace(
        F.when(value.rlike(r"^[(\[]"), value), r"\s+|,\s*(?=[)\]])", ""
    )
    spaced = F.replace(compact, F.lit(","), F.lit(", "))
    return null_to_empty(
        F.regexp_replace(spaced, rf"^\(({_INTEGER_PATTERN})\)", "($1,)")
    )


# Neural network hyperparameters to extract as columns, mapped to the parsers for their logged values.
SETTING_PARSERS = {
    "activation": _parse_string,
    "alpha": _parse_number,
    "hidden_layer_sizes": _parse_layer_sizes,
    "learning_rate_init": _parse_number,
    "max_iter": _parse_integer,
    "solver": _parse_string,
}


def parse_typed_results(blocks: DataFrame) -> DataFrame:
    """Return results whose parameters are all supported literals, with a typed column per ``SETTING_PARSERS`` key.

    A setting that is missing or has the wrong type defaults to '' or 0. Duplicate keys keep their last value.
    """
    setting_patterns = (
        rf"""(?:'{key}'|"{key}")\s*+:\s*+({_VALUE_PATTERN})"""
        for key in SETTING_PARSERS
    )
    pair_pattern = "|".join(
        [*setting_patterns, rf"{_QUOTED_STRING_PATTERN}\s*+:\s*+{_VALUE_PATTERN}"]
    )
    params_pattern = (
        rf"^\{{\s*+(?:(?:{pair_pattern})\s*+(?:,\s*+(?!\}})|(?=\}})))*+\}}\z"
    )
    valid_blocks = blocks.withColumn(
        "values", _extract_groups("params", params_pattern, len(SETTING_PARSERS))
    ).filter(F.size("values") > 1)
    settings = (
        parser(F.get("values", index)).alias(key)
        for index, (key, parser) in enumerate(SETTING_PARSERS.items())
    )
    return valid_blocks.select(*LINE_KEYS, "model_name", *METRICS, *settings)


def parse_model_results(lines: DataFrame, model_name: str) -> DataFrame:
    """Parse log lines into typed results for one model. See ``parse_typed_results``."""
    return parse_typed_results(
        parse_result_blocks(lines).filter(F.col("model_name") == model_name)
    )


def parse_search_steps(lines: DataFrame) -> DataFrame:
    """Return each progress update with the immediately preceding result and the log's running ``best_top3``."""
    results = (
        parse_result_blocks(lines)
        .drop("model_name")
        .withColumn("line_no", F.col("line_no") + LINES_PER_BLOCK)
    )
    running_window = Window.partitionBy("log_id").orderBy("line_no")
    steps = parse_progress_updates(lines).join(results, list(LINE_KEYS), "full")
    return steps.withColumn(
        "best_top3", F.max("top3_accuracy").over(running_window)
    ).dropna(subset="match_no")


def format_progress(
    model_name: str, step: int, total_steps: int, elapsed_seconds: float
) -> str:
    """Format a search's progress at ``step`` as a line that ``parse_progress_updates`` can parse."""

    def format_duration(seconds: float) -> str:
        return f"{seconds // 3600:.0f}:{seconds % 3600 // 60:02.0f}:{seconds % 60 // 1:02.0f}"

    percent = (200 * step + total_steps) // (2 * total_steps)
    eta_and_rate = (
        f"{format_duration(elapsed_seconds / step * (total_steps - step))}, {elapsed_seconds / step:.2f}s/it"
        if step
        else "?, ?it/s"
    )
    return f"Tuning {model_name}: {percent:3}%|{'#' * (percent // 10):10}| {step}/{total_steps} [{format_duration(elapsed_seconds)}<{eta_and_rate}]"


def format_result(
    model_name: str, params: dict[str, object], metrics: dict[str, float]
) -> str:
    """Format a result as a four-line block that ``parse_result_blocks`` can parse."""
    metric_lines = (
        f"{label}{metrics[name]:.3f}" for name, label in METRIC_LABELS.items()
    )
    return "\n".join([f"✅ Model: {model_name}, Params: {params!r}", *metric_lines])
