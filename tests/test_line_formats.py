"""Test reading and writing JSON Lines, log files and CSV. All malformed lines are synthetic test data."""

import json
import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pricesift.plans import candidates, pages
from pricesift.session import create_small_df
from pricesift.sources import training_log
from pricesift.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    make_line_rows,
    stored,
    write_table,
)


def load_export(spark, data_dir, lines: list[str]) -> list[dict]:
    write_table(
        data_dir,
        "export_lines",
        make_line_rows("export_id", {"20240101-000000": lines}),
    )
    return collect_dicts(
        pages.load_page_exports(spark, str(data_dir)).orderBy("line_no")
    )


def test_page_requires_single_json_object_with_integer_id(spark, tmp_path):
    cases = {
        "blank": ["", " \t\xa0"],
        "bad_json": [
            *(
                '{"id": 1',
                '{"id": 1} x',
                '{"id": 1}{"id": 2}',
                '{"id": 1}]',
                '{"id": 1}, 2',
                '{"id": 1,}',
                "{'id': 1}",
            ),
            *(
                '[{"id": 1}]',
                "null",
                "7",
                '{"id": 01}',
                '{"id": 1, "x": NaN}',
                '{"id": 1, "x": "\t"}',
            ),
        ],
        "bad_id": [
            "{}",
            '{"id": null}',
            '{"id": "1"}',
            '{"id": 1.0}',
            '{"id": true}',
            '{"ID": 1}',
            f'{{"id": {2**63}}}',
        ],
        "ok": [
            ' {"id": -1}\r',
            f'{{"id": {2**63 - 1}}}',
            '{"id": "x", "id": 1}',
            '{"\\u0069d": 1}',
        ],
    }
    expected = {line: status for status, lines in cases.items() for line in lines}
    rows = load_export(spark, tmp_path, list(expected))
    assert dict(zip(expected, (row["status"] for row in rows))) == expected


def test_page_fields_with_invalid_types_are_null(spark, tmp_path):
    lines = [
        '{"id": 1, "url": 5, "price_user": true, "created_at": "1", "content_html": [],'
        ' "product_options": {}, "xhrs": 1}',
        '{"id": 2, "price_user": 1e999, "created_at": 9223372036854775807, "product_options": "[1]", "xhrs": null}',
        '{"id": 3, "url": "a", "url": "\\u20ac\\/", "price_user": 1e-7, "created_at": 1500, "other": {"a": 1, "a": 2},'
        ' "content_html": "\\ud83d\\ude9a", "product_options": [null, 1, {"name": 2}], "xhrs": []}',
        '{"id": 4, "price_user": "1e5", "xhrs": "{}"}',
    ]
    fields = (
        "url",
        "price_user_clean",
        "created_at",
        "html_len",
        "option_count",
        "xhrs_form",
    )
    assert [
        [row[name] for name in fields] for row in load_export(spark, tmp_path, lines)
    ] == [
        [None] * 6,
        [None] * 6,
        ["€/", 1e-7, datetime.fromtimestamp(1.5, UTC), 1, 3, "nested"],
        [None, 15.0, None, None, None, "text"],
    ]


def test_nested_and_string_encoded_responses_yield_same_candidates(spark, tmp_path):
    responses = '{"z": 2.50, "huge": 1e999, "a": [true, 12345678901234567890123, 0.1234567890123456789], "z": "9,99"}'
    lines = [
        f'{{"id": 1, "price_user": 9.99, "xhrs": {payload}}}'
        for payload in (responses, json.dumps(responses))
    ]
    write_table(tmp_path, "export_lines", make_line_rows("export_id", {"e": lines}))
    write_table(tmp_path, "shops", [])
    expected = brute_force.training_rows(
        {"id": 1, "price_user": 9.99, "xhrs": responses}, []
    )
    actual_df = candidates.build_training_set_from_export(spark, str(tmp_path)).drop(
        "export_id", "line_no"
    )
    assert_same_rows(actual_df, expected * 2)


def test_training_log_appends_only_new_entries_and_preserves_existing_files(
    spark, tmp_path
):
    def append_entries(*entry_numbers: int) -> dict[Path, bytes]:
        entries = [
            (entry_no, datetime.now(UTC), "mlp", "{}", *[None] * 5, "path")
            for entry_no in entry_numbers
        ]
        training_log.TrainingLog(spark, str(tmp_path)).append(
            create_small_df(spark, entries, training_log.SCHEMA)
        )
        return {file: file.read_bytes() for file in tmp_path.rglob("*.csv")}

    initial_files = append_entries(1, 5)
    assert append_entries(1, 5) == append_entries() == initial_files
    assert initial_files.items() < append_entries(3, 5, 6).items()
    assert all(
        content.startswith(b"entry_no,logged_at,") for content in initial_files.values()
    )
    assert sorted(
        row.entry_no
        for row in training_log.TrainingLog(spark, str(tmp_path)).read().collect()
    ) == [1, 3, 5, 6]
