"""Exact order statistics computed from histograms to avoid a full sort."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricesift.functions.numbers import log_scale_bin

_FIRST_BINS_PER_DOUBLING = 32
_REFINEMENT_BINS = 16_384
_MEDIAN_BINS_PER_DOUBLING = 4096


class _Bin(NamedTuple):
    low: float
    high: float
    rows: int


class RankedValues(NamedTuple):
    """A group's value count and its values at the requested ranks."""

    count: int
    at: dict[int, float]


def _build_histograms(df: DataFrame, bin_number: Column) -> dict[int, list[_Bin]]:
    """Return each group's non-empty bins in ascending order, with their min value, max value and row count."""
    histograms = defaultdict(list)
    bin_stats_df = df.groupBy("group", bin_number).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    for group, _, *stats in bin_stats_df.collect():
        histograms[group].append(_Bin(*stats))
    return {group: sorted(bins) for group, bins in histograms.items()}


def _refine_histograms(
    df: DataFrame, target_bins: Iterable[tuple[int, _Bin]]
) -> dict[int, list[_Bin]]:
    """Build finer histograms of the values in the given (group, bin) pairs."""
    value = F.col("value")
    in_any_bin, bin_numbers = F.lit(False), []
    for index, (group, (low, high, _)) in enumerate(target_bins):
        in_bin = (F.col("group") == group) & value.between(low, high)
        in_any_bin |= in_bin
        bin_numbers.append(
            F.when(
                in_bin,
                F.floor(((value - low) / (high - low) + 2 * index) * _REFINEMENT_BINS),
            )
        )
    return _build_histograms(df.filter(in_any_bin), F.coalesce(*bin_numbers))


def _locate_rank(bins: Iterable[_Bin], rank: int) -> tuple[_Bin, int]:
    """Return the bin containing the value at ``rank``, and that value's rank within the bin."""
    for bin_ in bins:
        if rank < bin_.rows:
            return bin_, rank
        rank -= bin_.rows
    raise ValueError(
        "A rank lies beyond its group, or the input changed between two passes."
    )


def values_at_ranks(
    df: DataFrame, choose_ranks: Callable[[int, Mapping[int, int]], Iterable[int]]
) -> dict[int, RankedValues]:
    """Return the exact values at the requested 0-based ranks for a small number of groups.

    ``df`` must have an integer ``group`` and a finite numeric ``value``. ``choose_ranks`` receives a group and the
    sizes of all groups. Each pass aggregates a histogram of bounded size, and the next refines the bins containing
    a requested rank. Two passes handle millions of rows and four handle trillions; duplicate values add no passes.
    """
    histograms = _build_histograms(
        df, log_scale_bin(F.col("value"), _FIRST_BINS_PER_DOUBLING)
    )
    sizes = {
        group: sum(bin_.rows for bin_ in bins) for group, bins in histograms.items()
    }
    locations = {
        (group, rank): _locate_rank(histograms[group], rank)
        for group in sizes
        for rank in choose_ranks(group, sizes)
    }

    while unresolved := {
        key: (bin_, rank)
        for key, (bin_, rank) in locations.items()
        if bin_.low != bin_.high
    }:
        histograms = _refine_histograms(
            df, {(group, bin_) for (group, _), (bin_, _) in unresolved.items()}
        )
        for (group, rank), (bin_, rank_in_bin) in unresolved.items():
            sub_bins = (
                sub_bin
                for sub_bin in histograms[group]
                if bin_.low <= sub_bin.low <= bin_.high
            )
            locations[group, rank] = _locate_rank(sub_bins, rank_in_bin)

    results = {group: RankedValues(size, {}) for group, size in sizes.items()}
    for (group, rank), (resolved_bin, _) in locations.items():
        results[group].at[rank] = resolved_bin.low
    return results


def grouped_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value_col`` per group, for any number of groups of any size.

    A per-group histogram locates the narrow bin containing the median; only that bin's distinct values are sorted.
    """
    binned_df = df.withColumn(
        "_bin", log_scale_bin(F.col(value_col), _MEDIAN_BINS_PER_DOUBLING)
    )
    counts_df = binned_df.groupBy(*group_cols, "_bin", value_col).count()
    bin_window = Window.partitionBy(*group_cols).orderBy("_bin")
    group_size = F.sum("count").over(
        bin_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    bin_offset = F.sum("count").over(bin_window) - F.col("count")
    # Position of the median relative to the start of the current bin or value. Ends in .5 for even-sized groups.
    median_pos = F.col("_middle")
    overlaps_median = (median_pos > -1) & (median_pos < F.col("count"))

    bins_df = counts_df.groupBy(*group_cols, "_bin").agg(F.sum("count").alias("count"))
    median_bins_df = (
        bins_df.withColumn("_middle", (group_size - 1) / 2 - bin_offset)
        .filter(overlaps_median)
        .drop("count")
    )
    value_offset = F.sum("count").over(
        Window.partitionBy(*group_cols, "_bin").orderBy(value_col)
    ) - F.col("count")
    near_median_df = counts_df.join(median_bins_df, [*group_cols, "_bin"]).withColumn(
        "_middle", median_pos - value_offset
    )
    return (
        near_median_df.filter(overlaps_median)
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias(output_col))
    )
