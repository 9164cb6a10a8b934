"""Test operators that distribute global ordering and skewed keys across tasks."""

import random
import statistics
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from pricesift.operators import skew
from pricesift.operators.ordering import with_preceding_max, with_row_index
from pricesift.operators.quantiles import grouped_median, values_at_ranks
from pricesift.operators.ranking import join_scores
from pricesift.plans.inputs import table
from pricesift.session import create_small_df
from tests.helpers import assert_same_rows, get_executed_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")
RNG = random.Random(5)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            "double",
            [
                RNG.choice(
                    [0.0, 19.99, RNG.uniform(-1, 1) * 10 ** RNG.randrange(-300, 308)]
                )
                for _ in range(3000)
            ],
        ),
        (
            "double",
            [1 + 2.0 ** -RNG.randrange(8, 53) * RNG.randrange(3) for _ in range(3000)],
        ),
        (
            "bigint",
            [2**63 - 1 - RNG.randrange(10 ** RNG.randrange(1, 17)) for _ in range(3000)]
            + [-(2**63)],
        ),
    ],
    ids=["spread out", "crowded", "beyond double precision"],
)
def test_values_at_ranks_match_sorted_values(spark, kind, values):
    df = create_small_df(
        spark,
        [(i % 2, value) for i, value in enumerate(values)],
        f"group int, value {kind}",
    )
    actual = values_at_ranks(
        df, lambda group, sizes: [0, 1, sizes[group] // 3, sizes[group] - 1]
    )
    for group in (0, 1):
        ordered = sorted(values[group::2])
        assert actual[group] == (
            len(ordered),
            {
                rank: ordered[rank]
                for rank in (0, 1, len(ordered) // 3, len(ordered) - 1)
            },
        )


def test_grouped_median(spark):
    rng = random.Random(6)
    groups = [
        [
            rng.choice([0.0, 0.5, 0.5 + rng.random() / 1e6, rng.random()])
            for _ in range(size)
        ]
        for size in [*range(1, 40), 2000]
    ]
    df = create_small_df(
        spark,
        [(key, value) for key, values in enumerate(groups) for value in values],
        "key int, x double",
    )
    assert dict(grouped_median(df, ["key"], "x", "median").collect()) == dict(
        enumerate(map(statistics.median, groups))
    )


def test_row_index_and_preceding_max_span_range_partitions(spark):
    rng = random.Random(7)
    values = [None] * 300 + [
        rng.choice([None, i + rng.uniform(0, 400)]) for i in range(700)
    ]
    df = create_small_df(
        spark,
        [(i // 400, i, x) for i, x in enumerate(values)],
        "day int, id int, x double",
    )
    shuffled_df = df.repartition(5, "x")
    order_by = ["day", "id"]

    assert all(
        row.position == row.id
        for row in with_row_index(shuffled_df, order_by, "position").collect()
    )
    expected = accumulate(
        values[:-1], lambda acc, x: max(filter(None, [acc, x]), default=None), initial=0
    )
    actual = (
        with_preceding_max(shuffled_df, order_by, "x", "best").orderBy("id").collect()
    )
    assert [row.best for row in actual] == [
        running_max or None for running_max in expected
    ]


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_salted_join_matches_regular_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 10)
    lookup_df = create_small_df(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")],
        "key int, name string",
    )
    keys = [1] * 200 + [2] * 3 + [5] * 50 + [None] * 50
    skewed_df = create_small_df(
        spark, [*zip(keys, range(999)), *[(4, 0)] * 300], "key int, x int"
    )
    assert_same_rows(
        skew.salted_join(lookup_df, skewed_df, ["key"], how),
        lookup_df.join(skewed_df, "key", how),
    )


@pytest.mark.parametrize(("key", "how"), [(1, "left"), (None, "right")])
def test_salted_join_spreads_hot_key_across_partitions(spark, monkeypatch, key, how):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 100)
    skewed_df = spark.range(10_000).withColumn("key", F.lit(key).cast("int"))
    joined_df = skew.salted_join(
        create_small_df(spark, [(1,), (2,)], "key int"), skewed_df, ["key"], how
    )
    assert (
        max(Counter(joined_df.select(F.spark_partition_id()).collect()).values()) < 3000
    )


def test_scores_are_shuffled_once_before_join(spark, small_data):
    scored_df = join_scores(
        table(spark, small_data, "training_rows"),
        table(spark, small_data, "candidate_scores"),
    )
    assert get_executed_plan(scored_df).count("Exchange") == 2


def test_salted_join_handles_column_names_that_need_quoting(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 10)
    lookup_df = spark.range(1).selectExpr("id AS key")
    skewed_df = spark.range(50).selectExpr("0L AS key", "id AS `odd.name`")
    joined_df = skew.salted_join(lookup_df, skewed_df, ["key"], "inner")
    assert sorted(map(tuple, joined_df.collect())) == [(0, i) for i in range(50)]
