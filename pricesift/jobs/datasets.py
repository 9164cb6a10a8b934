"""Jobs that build and preprocess training sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesift.jobs.incremental import apply_new_batches
from pricesift.jobs.outcome import Outcome, observe_row_count, finish_job
from pricesift.operators import labelling, sampling
from pricesift.operators.features import BASIC_FEATURES, with_basic_features
from pricesift.operators.ordering import top_n_per_group
from pricesift.operators.page_versions import EXPORT_VERSION_COLUMNS
from pricesift.operators.resampling import oversample_by_draws
from pricesift.operators.sampling import LABEL, TRAIN
from pricesift.operators.shops import shop_encoding, with_shop_index
from pricesift.session import materialize, run_concurrently, spread
from pricesift.sources import page_exports
from pricesift.sources.ledger import publishing
from pricesift.sources.table_kinds import TRAINING_LISTS
from pricesift.sources.tables import TABLE_SCHEMAS, read_table, write_csv, write_parquet
from pricesift.sources.training_sets import read_training_set


def _read_exports(spark: SparkSession, exports: str) -> DataFrame:
    return spread(
        page_exports.open_exports(spark, exports).read(), *EXPORT_VERSION_COLUMNS
    )


def _write_parquet_and_csv(df: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet, then write CSV from the Parquet output so that the pages are parsed only once."""
    stored_df = write_parquet(df, f"{output_dir}/parquet")
    write_csv(stored_df, f"{output_dir}/csv")
    return stored_df


def build_training_set(
    spark: SparkSession, pages: str, shops: str, output: str
) -> Outcome:
    """Build the labelled training set from scraped pages, with one row per price candidate."""
    pages_df = read_table(spark, pages, ("id", *labelling.PAGE_COLUMNS))
    shops_df = read_table(spark, shops, TABLE_SCHEMAS["shops"])
    training_df, get_row_count = observe_row_count(
        labelling.training_set(spread(pages_df, "id"), shops_df)
    )
    with publishing(spark, output) as output_dir:
        stored_df, pages_read = run_concurrently(
            spark, lambda: write_parquet(training_df, output_dir), pages_df.count
        )
    return finish_job(
        "Built the training set",
        stored_df,
        pages_read=pages_read,
        rows_written=get_row_count(),
        folder=output_dir,
    )


def build_training_set_from_exports(
    spark: SparkSession, exports: str, shops: str, output: str
) -> Outcome:
    """Build the labelled training set from JSON Lines exports, as Parquet and CSV, and quarantine invalid lines."""
    lines_df = page_exports.parse_lines(_read_exports(spark, exports))
    shops_df = read_table(spark, shops, TABLE_SCHEMAS["shops"])
    # Materialize one compact row per line, excluding the page text, and reuse it for both outputs.
    lists_df = materialize(
        labelling.training_lists(lines_df, shops_df, page_exports.QUARANTINE_COLUMNS)
    )
    unpacked_df = labelling.unpack_training_lists(lists_df)
    training_df, get_row_count = observe_row_count(
        unpacked_df.select(*EXPORT_VERSION_COLUMNS, *labelling.TRAINING_SET_COLUMNS)
    )
    rejected_df, get_rejected_count = observe_row_count(
        lists_df.filter(F.isnull("raw_data_id")).select(
            *page_exports.QUARANTINE_COLUMNS
        )
    )
    with publishing(spark, output) as output_dir:
        stored_df, _ = run_concurrently(
            spark,
            lambda: _write_parquet_and_csv(training_df, output_dir),
            lambda: write_parquet(rejected_df, f"{output_dir}/quarantine"),
        )
    return finish_job(
        "Built the training set",
        stored_df,
        rows_written=get_row_count(),
        lines_rejected=get_rejected_count(),
        folder=output_dir,
    )


def build_regression_dataset(spark: SparkSession, exports: str, output: str) -> Outcome:
    """Build the price regression dataset from JSON Lines exports, as Parquet and CSV."""
    pages_df = page_exports.accepted_pages(_read_exports(spark, exports))
    regression_df, get_row_count = observe_row_count(
        labelling.regression_dataset(pages_df, EXPORT_VERSION_COLUMNS)
    )
    with publishing(spark, output) as output_dir:
        stored_df = _write_parquet_and_csv(regression_df, output_dir)
    return finish_job(
        "Built the regression dataset",
        stored_df,
        rows_written=get_row_count(),
        folder=output_dir,
    )


def refresh_training_set(
    spark: SparkSession, exports: str, shops: str, output: str
) -> Outcome:
    """Incrementally update a stored training set, rebuilding only the pages in exports not yet applied.

    The table stores one list of rows per page version, so a version with no rows removes the page's earlier rows.
    """
    shops_df = read_table(spark, shops, TABLE_SCHEMAS["shops"])

    def build_page_versions(lines_df: DataFrame) -> DataFrame:
        pages_df = page_exports.accepted_pages(lines_df)
        latest_per_export_df = top_n_per_group(
            pages_df, ["id", "export_id"], [F.desc("line_no")], 1
        )
        return labelling.training_lists(latest_per_export_df, shops_df, ["export_id"])

    source = page_exports.open_exports(spark, exports)
    training_df, applied_ids = apply_new_batches(
        spark, source, output, TRAINING_LISTS, build_page_versions
    )
    return finish_job(
        "Refreshed the training set", training_df, exports_applied=applied_ids
    )


def oversample(
    spark: SparkSession,
    training_set: str,
    output: str,
    seed: int = sampling.SEED,
    independent: bool = False,
) -> Outcome:
    """Write a class-balanced training set by oversampling the minority class.

    By default, minority rows are replicated nearly equally. With --independent, they are sampled with replacement.
    """
    oversample_fn = oversample_by_draws if independent else sampling.oversample
    balanced_df, get_row_count = observe_row_count(
        oversample_fn(read_training_set(spark, training_set), seed=seed)
    )
    with publishing(spark, output) as output_dir:
        stored_df = write_parquet(balanced_df, output_dir)
    return finish_job(
        "Balanced the training set",
        stored_df,
        rows_written=get_row_count(),
        folder=output_dir,
    )


def prepare_splits(
    spark: SparkSession, training_set: str, output: str, seed: int = sampling.SEED
) -> Outcome:
    """Write cleaned train, validation and test sets, splitting by page to avoid leakage and oversampling only train."""
    features_df = with_basic_features(read_training_set(spark, training_set))
    columns = ("row_id", "raw_data_id", *BASIC_FEATURES, LABEL)
    split_df = sampling.split_pages(
        features_df.select(*columns), sampling.HOLD_OUT_WITH_VALIDATION, seed
    )
    balanced_df = sampling.oversample(
        split_df, among=F.col("split") == TRAIN, seed=seed
    )
    with publishing(spark, output) as output_dir:
        stored_df = write_parquet(balanced_df, output_dir, partition_by="split")

    counts = (
        stored_df.groupBy("split", LABEL)
        .agg(F.count_if(F.col("copy_no") == 1), F.count("*"))
        .collect()
    )
    label_counts = {
        f"{split}/{label}": {"before": before, "after": after}
        for split, label, before, after in sorted(counts)
    }
    return finish_job(
        "Prepared the splits", stored_df, label_counts=label_counts, folder=output_dir
    )


def encode_shops(
    spark: SparkSession, training_set: str, shops: str, output: str
) -> Outcome:
    """Encode the shop domains of a training set as integer indices, and save the mapping for later scoring."""
    training_df = read_training_set(spark, training_set)
    with publishing(spark, output) as output_dir:
        encoding_df = write_parquet(
            shop_encoding(
                training_df, read_table(spark, shops, TABLE_SCHEMAS["shops"])
            ),
            output_dir,
        )
    return finish_job(
        "Encoded the shops",
        with_shop_index(training_df, encoding_df),
        folder=output_dir,
    )
