"""Test that weighted FM training matches Spark ML on oversampled rows and reads each distinct example once per pass."""

import numpy as np
import pytest
from pyspark.ml.classification import FMClassifier
from pyspark.sql import functions as F

from pricesift.models import factor_passes, interactions
from pricesift.models.base import TEXT_INDICATORS
from pricesift.models.interactions import FactorisationSettings, ShopInteractions
from pricesift.operators.sampling import LABEL, SEED, oversample


def candidates(spark, num_rows: int):
    """Build synthetic rows for four shops and a null domain, with positives mostly at a shop-dependent depth."""
    shop, depth = F.col("id") % 5, F.col("id") % 7
    columns = dict.fromkeys(TEXT_INDICATORS.columns, F.lit(0)) | {
        "row_id": F.col("id"),
        "domain": F.when(shop > 0, F.concat(F.lit("shop"), shop, F.lit(".example"))),
        "depth": depth,
        "css_len": F.col("id") % 3 * 4,
        "tag_is_span": F.col("id") % 2,
        LABEL: ((depth == shop % 2 * 6) | (F.col("id") % 23 == 0)).cast("int"),
    }
    return spark.range(num_rows).withColumns(columns)


def test_weighted_fm_matches_spark_ml_on_oversampled_rows(spark, monkeypatch):
    monkeypatch.setattr(factor_passes, "EXAMPLES_PER_BLOCK", 40)
    df = candidates(spark, 900)
    model = ShopInteractions.fit(df, FactorisationSettings(passes=12))
    oversampled_df = interactions._with_feature_vector(
        oversample(df), model.domains, TEXT_INDICATORS
    )
    spark_fm = FMClassifier(
        labelCol=LABEL,
        factorSize=16,
        maxIter=12,
        stepSize=0.05,
        regParam=0.001,
        seed=SEED,
    )
    expected = spark_fm.fit(oversampled_df)
    assert model.machine.intercept == pytest.approx(expected.intercept, abs=1e-8)
    assert np.allclose(
        model.machine.linear.toArray(), expected.linear.toArray(), rtol=0, atol=1e-8
    )
    assert np.allclose(
        model.machine.factors.toArray(), expected.factors.toArray(), rtol=0, atol=1e-8
    )
    assert (model.machine.getMaxIter(), model.machine.getFactorSize()) == (12, 16)


def test_duplicate_examples_are_aggregated_into_weights(spark, monkeypatch):
    recorded_counts = []

    def spy_on_blocks(examples_df, indicator_cols) -> factor_passes.Blocks:
        recorded_counts.append(examples_df.agg(F.count("*"), F.sum("copies")).first())
        return factor_passes.Blocks(examples_df, indicator_cols)

    monkeypatch.setattr(interactions, "Blocks", spy_on_blocks)
    df = candidates(spark, 200_000)
    ShopInteractions.fit(df, FactorisationSettings(passes=1))
    [(num_examples, total_weight)] = recorded_counts
    assert (
        num_examples <= 5 * 7 * 3 * 2 * 2
        and total_weight == 2 * df.filter(F.col(LABEL) == 0).count()
    )


def test_mini_batch_fraction_samples_individual_copies(spark):
    examples_df = spark.createDataFrame(
        [(-1, 1, 30_000, 0.0), (-1, 0, 10_000, 0.0)],
        ["shop", "label", "copies", "sign"],
    )
    blocks = factor_passes.Blocks(examples_df, ["sign"])
    initial_params = factor_passes.Parameters(0.0, np.zeros((1, 3)))
    full_grad, first_batch_grad, second_batch_grad = (
        blocks._gradient(initial_params, *sampling_args)[0]
        for sampling_args in ((0, 1.0), (0, 0.5), (1, 0.5))
    )
    assert full_grad == pytest.approx(-0.25) and first_batch_grad != second_batch_grad
    assert [first_batch_grad, second_batch_grad] == pytest.approx(
        [full_grad, full_grad], abs=0.01
    )
