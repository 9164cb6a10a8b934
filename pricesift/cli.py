"""Command-line interface with one subcommand per job and options generated from the job's signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace

from pricesift.errors import InputError
from pricesift.jobs import datasets, logs, pages, prediction, search, trackers, training
from pricesift.jobs.outcome import Outcome, logger
from pricesift.plans.catalogue import run_query, run_sql
from pricesift.session import build_session
from pricesift.streaming.logs import stream_tuning_best
from pricesift.streaming.pages import (
    stream_coverage,
    stream_predictions,
    stream_training_rows,
)
from pricesift.streaming.scores import stream_top_candidates

JOBS: tuple[Callable[..., Outcome], ...] = (
    pages.load_database_pages,
    pages.export_pages,
    pages.load_exports,
    pages.merge_exports,
    pages.find_page,
    pages.export_options,
    pages.profile_responses,
    pages.read_prices_by_path,
    trackers.export_trackers,
    datasets.build_training_set,
    datasets.build_training_set_from_exports,
    datasets.build_regression_dataset,
    datasets.refresh_training_set,
    datasets.oversample,
    datasets.prepare_splits,
    datasets.encode_shops,
    training.train_knn,
    training.train_regressor,
    training.evaluate_regressor,
    training.train_basic_network,
    training.train_extended_network,
    training.train_shop_network,
    training.train_boosted_classifier,
    training.choose_tree_count,
    training.train_shop_interactions,
    training.add_shops,
    training.package_classifier,
    training.train_and_promote,
    search.tune_boosted_trees,
    search.tune_networks,
    search.tune_and_follow,
    search.cross_validate,
    search.cross_validate_pages,
    search.cross_validate_families,
    search.compare_families,
    search.train_from_pages,
    prediction.predict_pages,
    prediction.score_pages,
    prediction.score_candidates,
    prediction.predict_and_report,
    prediction.review_pages,
    prediction.evaluate_predictions,
    prediction.report_predictions,
    prediction.load_predictions,
    prediction.upsert_predictions,
    logs.analyze_tuning_logs,
    logs.read_wrapped_logs,
    logs.follow_search_logs,
    logs.append_training_log,
    stream_training_rows,
    stream_predictions,
    stream_coverage,
    stream_top_candidates,
    stream_tuning_best,
    run_query,
    run_sql,
)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is inspect.Parameter.empty:
        subparser.add_argument(flag, required=True)
    elif is_dataclass(default):

        def settings(text: str):
            return replace(default, **json.loads(text))

        help_text = f"fields to change in {json.dumps(asdict(default))}"
        subparser.add_argument(
            flag, type=settings, default=default, metavar="JSON", help=help_text
        )
    elif default is False:
        subparser.add_argument(flag, action="store_true")
    elif default is None:
        subparser.add_argument(flag)
    else:
        subparser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default!r}"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "pricesift", description="Find the price on scraped product pages with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="N",
            help="also print N rows of the result",
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report as JSON."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = job(build_session(f"pricesift {job.__name__}"), **options)
    except InputError as error:
        parser.exit(1, f"pricesift: {error}\n")
    if rows_to_show:
        result.rows.show(rows_to_show, truncate=False)
    print(json.dumps(result.report, indent=1, default=str))
