"""Test the command-line interface."""

import json

import pytest

from pricesift import cli
from pricesift.plans.inputs import table_path


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args) -> dict:
        cli.main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_pipeline_runs_end_to_end(run, small_data, tmp_path):
    pages_path = table_path(small_data, "raw_data")
    shops_path = table_path(small_data, "shops")
    training_dir = tmp_path / "set"
    models_dir = tmp_path / "models"
    runs_dir = tmp_path / "runs"
    assert (
        run(
            "build-training-set",
            "--pages",
            pages_path,
            "--shops",
            shops_path,
            "--output",
            training_dir,
        )["pages_read"]
        == 100
    )
    run(
        "train-boosted-classifier",
        "--training-set",
        training_dir,
        "--models",
        models_dir,
        "--settings",
        '{"trees": 3}',
    )
    prediction_summary = run(
        "predict-pages",
        "--pages",
        pages_path,
        "--model",
        models_dir,
        "--output",
        runs_dir,
        "--places",
        5,
    )
    metrics = run("evaluate-predictions", "--runs", runs_dir)
    assert metrics["records"] == prediction_summary["pages_predicted"]
    assert (
        0.5
        < metrics["accuracy_at_1"]
        <= metrics["recall_at_3"]
        <= metrics["recall_at_5"]
    )


def test_runs_query_by_name(run, small_data, tmp_path):
    assert (
        run(
            "run-query",
            "--name",
            "class_balance",
            "--data-dir",
            small_data,
            "--output",
            tmp_path,
        )["rows_written"]
        == 2
    )


def test_find_page_without_match_fails_and_reports_search_term(run, small_data, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(
            "find-page",
            "--exports",
            table_path(small_data, "export_lines"),
            "--term",
            "no-such-shop",
        )
    assert exc_info.value.code == 1
    assert "'no-such-shop'" in capsys.readouterr().err
