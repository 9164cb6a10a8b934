"""Tests for logging and monitoring the progress of a hyperparameter search."""

from pricesift.operators.tuning_logs import format_progress


def metrics(top3: float) -> dict[str, float]:
    return {"top3_accuracy": top3, "accuracy": 0.5, "f1_score": 0.125}


def test_progress_line_shows_elapsed_time_eta_and_rate():
    assert (
        format_progress("mlp", 1, 8, 3661.9)
        == "Tuning mlp:  13%|#         | 1/8 [1:01:01<7:07:13, 3661.90s/it]"
    )
