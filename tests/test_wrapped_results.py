"""Test parsing of results with multiline parameters against a sequential reference parser."""

import random
import re

import pytest
from pricesift.operators.tuning_logs import METRIC_LABELS
from pricesift.operators.wrapped_results import parse_multiline_results
from pricesift.session import create_small_df

METRIC_LINES = [
    f"{label}{value}"
    for label, value in zip(METRIC_LABELS.values(), ("0.75", ".5", "1."))
]
# Synthetic log fragments. Combined in random order, they also produce every kind of malformed record.
LOG_FRAGMENTS = [
    ["✅ Model: mlp, Params: {'alpha': 1,"],
    [
        "Tuning 5%|✅ Model: é, ✅ Model: first, Params: {'a': '✅ Model: second, Params: {}"
    ],
    ["✅ Model: mlp, Params: none}"],
    [" 'layers': {'size': 3}"],
    [" 'solver': 'sgd'}", *METRIC_LINES],
    ["}", *METRIC_LINES[:2], f"{METRIC_LINES[2]} "],
    METRIC_LINES,
    [""],
    ["a warning"] * 12,
]


def parse_log_sequentially(log_id: int, lines: list[str]) -> list[tuple]:
    results, record = [], None
    for line_no, line in enumerate(lines):
        if header := re.search(r"✅ Model: (\w+), Params: (\{.*)", line, re.ASCII):
            model_name, record = header[1], [header[2]]
        elif record:
            record.append(line)
        if (
            record
            and line.endswith("}")
            and lines[line_no + 1 : line_no + 4] == METRIC_LINES
        ):
            results.append(
                (
                    log_id,
                    len(results) + 1,
                    model_name,
                    "\n".join(record),
                    0.75,
                    0.5,
                    1.0,
                )
            )
            record = None
    return results


def test_deduplicates_lines_and_drops_only_result_with_missing_line(spark):
    record = [*LOG_FRAGMENTS[0], " 'beta': 2,", *LOG_FRAGMENTS[4]]
    rows = [
        (1, line_no, line) for line_no, line in enumerate(record * 2) if line_no != 1
    ] * 2
    actual_df = parse_multiline_results(
        create_small_df(spark, rows, "log_id bigint, line_no bigint, line string")
    )
    assert actual_df.collect() == parse_log_sequentially(1, record)
