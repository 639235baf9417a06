"""Derive susceptibility tests, admission labels and resistance rates from culture results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, try_divide

from wardsight.clinical import LABEL
from wardsight.functions.scalars import is_resistant, to_sorted_csv
from wardsight.operators.classes import resistance_aggregates


def filter_susceptibility_tests(cultures_df: DataFrame) -> DataFrame:
    """Keep inpatient culture rows that have both a tested antibiotic and a recorded result."""
    return cultures_df.filter(
        "hadm_id IS NOT NULL AND ab_name IS NOT NULL AND interpretation IS NOT NULL"
    )


def build_resistance_target(cultures_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per cultured admission with its label, organisms, specimen types and any ``extra_aggs``.

    The label is 1 if any result is resistant, so sterile cultures are labelled 0. The aggregation state holds distinct
    names rather than rows and is partially aggregated before the shuffle. Supports streaming DataFrames.
    """
    return (
        cultures_df.filter(col("hadm_id").isNotNull())
        .groupBy("hadm_id")
        .agg(
            F.max(is_resistant().cast("int")).alias(LABEL),
            to_sorted_csv(collect_set("org_name")).alias("organisms_cultured"),
            to_sorted_csv(collect_set("spec_type_desc")).alias("specimen_types"),
            *extra_aggs,
        )
    )


def resistance_by_pair(tests_df: DataFrame, *group_cols: Column) -> DataFrame:
    """Compute the resistance rate by ``group_cols``, antibiotic and organism. Supports streaming DataFrames."""
    pair_cols = [
        col("ab_name").alias("antibiotic_tested"),
        col("org_name").alias("organism"),
    ]
    return tests_df.groupBy(*group_cols, *pair_cols).agg(
        *resistance_aggregates(is_resistant(), "test_count")
    )


def resistance_rates(tests_df: DataFrame) -> DataFrame:
    """Compute the resistance rate at each ``grain``: ``all``, ``antibiotic`` and antibiotic-organism ``pair``."""
    pairs_df = resistance_by_pair(tests_df)
    test_count, resistant_count = (
        coalesce(F.sum(name), lit(0)) for name in ("test_count", "resistant_count")
    )
    agg_exprs = [
        test_count.alias("test_count"),
        resistant_count.alias("resistant_count"),
        try_divide(resistant_count, test_count).alias("resistant_share"),
    ]
    # Unlike a rollup, this processes each test once and still returns the overall row for empty input.
    totals_by_grain = {
        "antibiotic": pairs_df.groupBy("antibiotic_tested").agg(*agg_exprs),
        "all": pairs_df.agg(*agg_exprs),
    }
    rates_df = pairs_df.select(lit("pair").alias("grain"), "*")
    for grain, totals_df in totals_by_grain.items():
        rates_df = rates_df.unionByName(
            totals_df.withColumn("grain", lit(grain)), allowMissingColumns=True
        )
    return rates_df
