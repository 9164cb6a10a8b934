"""The kinds of incrementally updated table and their merge strategies."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricesift.operators import labelling, page_versions, ranking, tuning_analysis


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class TableKind:
    """A table's merge strategy: ``merge`` reduces stored rows by key, and ``view`` transforms the result for readers.

    ``merge`` must preserve the schema and give the same result regardless of row order or earlier partial merges.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame] = _identity
    view: Callable[[DataFrame], DataFrame] = _identity


APPENDED = TableKind("appended")
PAGES = TableKind("pages", page_versions.newest_pages)
TRAINING_LISTS = TableKind(
    "training_lists",
    page_versions.newest_training_lists,
    labelling.unpack_training_lists,
)
PREDICTIONS = TableKind("predictions", page_versions.newest_predictions)
DAILY_COVERAGE = TableKind("daily_coverage", labelling.total_daily_coverage)
LEADING_CANDIDATES = TableKind(
    "leading_candidates", ranking.merge_leaders, ranking.current_leaders
)
BEST_RESULTS = TableKind("best_results", tuning_analysis.best_per_search)

KINDS = {
    kind.name: kind
    for kind in (
        APPENDED,
        PAGES,
        TRAINING_LISTS,
        PREDICTIONS,
        DAILY_COVERAGE,
        LEADING_CANDIDATES,
        BEST_RESULTS,
    )
}
