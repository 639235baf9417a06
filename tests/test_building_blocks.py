"""Test order statistics, running totals, skewed joins and the cluster helpers."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from tests.awkward import EDGE_CASE_STRINGS
from wardsight.functions.columns import double_literal, string_array
from wardsight.operators.joins import lookup_join
from wardsight.operators.quantiles import OrderStatistics, cut_points, exact_medians
from wardsight.operators.ranking import with_running_total
from wardsight.runtime import (
    broadcast_if_small,
    collect_small,
    get_checkpoint_dir,
    create_literal_df,
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(allow_nan=False)
        | st.sampled_from([0.0, 1.0, 1.0 + 2e-16, 1.0 + 4e-16]),
        min_size=1,
    )
)
def test_order_statistics_are_exact_for_arbitrary_doubles(spark, values):
    df = create_literal_df(
        spark,
        [(0, value, 1) for value in values],
        "series int, value double, weight int",
    )
    assert OrderStatistics(df).at({0: range(1, len(values) + 1)}) == {0: sorted(values)}


def test_order_statistics_are_exact_for_integers_beyond_double_precision(spark):
    values = [
        -(2**63),
        -(2**63) + 1,
        -(2**63) + 2,
        0,
        2**62,
        2**62 + 1,
        2**62 + 2,
        2**62 + 2**50,
        2**63 - 1,
    ]
    df = create_literal_df(
        spark,
        [(0, value, 1) for value in values],
        "series int, value bigint, weight int",
    )
    assert OrderStatistics(df).at({0: range(1, 10)}) == {0: values}


def test_medians_ignore_missing_values_and_average_middle_pair(spark):
    rows = [
        (1.0, None, 5),
        (2.0, None, 5),
        (3.0, float("nan"), 5),
        (10.0, None, -1),
        (None, None, 7),
    ]
    assert exact_medians(
        create_literal_df(spark, rows, "a double, b double, c int"), ["a", "b", "c"]
    ) == {"a": 2.5, "c": 5.0}


def test_median_is_exact_for_tightly_clustered_values(spark):
    df = spark.range(200_000).selectExpr("1e9 + pow(id / 1e6, 4) AS x")
    assert exact_medians(df, ["x"])["x"] == np.median(df.toArrow()["x"])


def test_cut_points_are_evenly_spaced_and_isolate_rare_values(spark):
    df = spark.range(10_000).selectExpr(
        "7 + id / 1e6 AS dense",
        "int(id = 5) AS rare",
        "int(id != 5) AS usual",
        "1 AS fixed",
    )
    cuts = cut_points(df, df.columns, 16)
    assert (cuts["rare"], cuts["usual"], cuts["fixed"]) == ([0.0], [0.0], [])
    assert np.diff([7, *cuts["dense"], 7.01]).max() <= 2 * 0.01 / 16


def test_duplicate_values_are_aggregated_before_rank_search(spark, monkeypatch):
    input_counts = []
    original_init = OrderStatistics.__init__

    def init_and_record_count(statistics, values):
        input_counts.append(values.count())
        original_init(statistics, values)

    monkeypatch.setattr(OrderStatistics, "__init__", init_and_record_count)
    df = spark.range(0, 20_000, 1, 2).selectExpr(
        "id % 2 AS flag", "id % 10 AS level", "1 + id % 10 AS tests"
    )
    assert cut_points(df, ["flag", "level"], 5) == {
        "flag": [0.0],
        "level": [0.0, 1.0, 3.0, 5.0, 7.0],
    }
    assert exact_medians(df, ["flag", "level"], weight="tests") == {
        "flag": 1.0,
        "level": 6.0,
    }
    assert input_counts == [24, 24]


def test_running_total_spans_many_partitions(spark):
    df = spark.range(5_000).withColumn("amount", col("id") % 7).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        totals = with_running_total(
            df, [desc("id")], col("amount"), "before"
        ).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    totals = totals.sort_values("id", ascending=False)
    assert list(totals.before) == list(totals.amount.cumsum() - totals.amount)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_spreads_hot_keys_without_losing_rows(spark, how):
    facts_df = spark.range(9_000, numPartitions=12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(6_000).selectExpr("id AS key", "id * 2 AS payload")
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    try:
        joined_df = lookup_join(facts_df, lookup_df, ["key"], how, rows_per_shard=250)
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    finally:
        for name in conf_overrides:
            spark.conf.unset(name)
    assert Counter(row[:2] for row in rows) == Counter(
        facts_df.join(lookup_df, "key", how).collect()
    )
    for hot_key in [5, None] if how == "left" else [5]:
        assert len({row.task for row in rows if row.key == hot_key}) >= 4


def test_broadcast_and_collect_respect_row_limits(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert broadcast_if_small(df, max_rows=10) is not df
    with pytest.raises(ValueError, match="at most 9 things"):
        collect_small(df, "things", max_rows=9)


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    assert checkpoint_dirs == ["/shared"]


def test_literals_round_trip(spark):
    numbers = [0.1, -1e-300, 1.7976931348623157e308, 5e-324, float("inf"), None]
    literals = [expr(double_literal(number)) for number in numbers]
    row = spark.range(1).select(string_array(EDGE_CASE_STRINGS), *literals).first()
    assert list(row) == [EDGE_CASE_STRINGS, *numbers]
