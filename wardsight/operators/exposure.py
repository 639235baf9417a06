"""Antibiotic exposure: match antibiotics in free-text drug names and aggregate prescribed hours."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
)

from wardsight.clinical import (
    ANTIBIOTICS,
    EXPOSURE_TOTALS,
    exposure_columns,
    sort_in_standard_order,
)
from wardsight.functions.columns import (
    pack_columns,
    quote,
    string_array,
    string_literal,
)
from wardsight.functions.scalars import hours_between, is_resistant
from wardsight.operators.classes import resistance_aggregates
from wardsight.operators.joins import lookup_join
from wardsight.runtime import collect_small


@dataclass(frozen=True)
class DrugPanel:
    """Mapping from search term to antibiotic. If a name matches several terms, the first in panel order is used."""

    antibiotic_by_term: dict[str, str]

    @classmethod
    def from_table(cls, drug_panel_df: DataFrame) -> DrugPanel:
        """Build a panel from a DataFrame with ``match_order``, ``term`` and ``antibiotic`` columns."""
        antibiotic_by_term: dict[str, str] = {}
        for row in sorted(
            collect_small(drug_panel_df, "drug panel rows"),
            key=lambda row: row.match_order,
        ):
            antibiotic_by_term.setdefault(row.term, row.antibiotic)
        return cls(antibiotic_by_term)

    @property
    def antibiotics(self) -> list[str]:
        """Antibiotics that have an exposure column: the standard ones, followed by any this panel adds."""
        return sort_in_standard_order(
            [*ANTIBIOTICS, *self.antibiotic_by_term.values()], ANTIBIOTICS
        )

    def tag(self, df: DataFrame, name_column: str) -> DataFrame:
        """Keep rows whose ``name_column`` has a case-insensitive whole-word term match, and add ``antibiotic``."""
        terms = string_array(self.antibiotic_by_term)
        antibiotic_map = map_from_arrays(
            terms, string_array(self.antibiotic_by_term.values())
        )
        matched_terms = array_intersect(
            terms, regexp_extract_all(lower(name_column), lit("[a-z]+"), 0)
        )
        # Exploding at most one match filters and tags in a single step, so each name is tokenised only once.
        tagged_df = df.withColumn("antibiotic", explode(F.slice(matched_terms, 1, 1)))
        return tagged_df.withColumn("antibiotic", antibiotic_map[col("antibiotic")])


def exposure_by_antibiotic(prescriptions_df: DataFrame, panel: DrugPanel) -> DataFrame:
    """Aggregate ``prescription_count`` and ``exposure_hours`` per admission and antibiotic. Supports streaming.

    Overlapping orders are each counted in full. An order with a missing or reversed interval contributes 0 hours.
    """
    hours = greatest(hours_between("starttime", "stoptime"), lit(0))
    return (
        _tag_antibiotic_orders(prescriptions_df, panel)
        .groupBy("hadm_id", "antibiotic")
        .agg(
            count("*").alias("prescription_count"), F.sum(hours).alias("exposure_hours")
        )
    )


def with_exposure(
    admissions_df: DataFrame, prescriptions_df: DataFrame, panel: DrugPanel
) -> DataFrame:
    """Add exposure hours per antibiotic and the ``EXPOSURE_TOTALS`` to each admission, using 0 if never prescribed."""
    hour_columns = exposure_columns(panel.antibiotics)
    hour_aggs = [
        expr(
            f"sum(exposure_hours) FILTER (WHERE antibiotic = {string_literal(antibiotic)}) AS {quote(column)}"
        )
        for antibiotic, column in zip(panel.antibiotics, hour_columns)
    ]
    drug_count_column, total_hours_column = EXPOSURE_TOTALS
    exposure_df = (
        exposure_by_antibiotic(prescriptions_df, panel)
        .repartition("hadm_id")
        .groupBy("hadm_id")
        .agg(
            *hour_aggs,
            count("*").alias(drug_count_column),
            F.sum("exposure_hours").alias(total_hours_column),
        )
    )
    return admissions_df.join(exposure_df, "hadm_id", "left").fillna(
        0, [*hour_columns, *EXPOSURE_TOTALS]
    )


def pack_exposure(df: DataFrame) -> DataFrame:
    """Pack the per-antibiotic hour columns into the ``abx_hours`` array column."""
    hour_columns = [
        name
        for name in df.columns
        if name.startswith("abx_") and name not in EXPOSURE_TOTALS
    ]
    return pack_columns(df, {"abx_hours": hour_columns})


def resistance_by_prior_exposure(
    tests_df: DataFrame, prescriptions_df: DataFrame, panel: DrugPanel
) -> DataFrame:
    """Aggregate resistance per antibiotic, split by whether it was ordered before the test in the same admission.

    Only the earliest order per admission and antibiotic matters, so orders are aggregated before the join.
    """
    first_orders_df = (
        _tag_antibiotic_orders(prescriptions_df, panel)
        .groupBy("hadm_id", "antibiotic")
        .agg(F.min("starttime").alias("first_start"))
    )
    tagged_tests_df = panel.tag(tests_df, "ab_name").select(
        "hadm_id", "antibiotic", "culture_time", "interpretation"
    )
    is_exposed = coalesce(col("first_start") < col("culture_time"), lit(False))
    return (
        lookup_join(tagged_tests_df, first_orders_df, ["hadm_id", "antibiotic"], "left")
        .groupBy("antibiotic", is_exposed.alias("exposed"))
        .agg(*resistance_aggregates(is_resistant(), "test_count"))
    )


def _tag_antibiotic_orders(prescriptions_df: DataFrame, panel: DrugPanel) -> DataFrame:
    return panel.tag(prescriptions_df.filter(col("hadm_id").isNotNull()), "drug")
