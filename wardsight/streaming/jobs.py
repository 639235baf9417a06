"""Streaming versions of the extraction and scoring jobs, built from the same operators.

Each run processes the files added to a table since the last run with the same ``output_dir``, at most
``files_per_batch`` per micro-batch, and returns the output table. If ``poll_every`` is set, it keeps polling for new
files. Hospital results can arrive weeks late and none may be dropped, so the aggregations use no watermark and keep
a small amount of state per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, trunc, when

from wardsight.clinical import CASE_KEY, CULTURE_LISTS, LABEL
from wardsight.functions.scalars import is_resistant
from wardsight.models.scorers import Scorer
from wardsight.models.store import resolve_model
from wardsight.operators.cohort import pack_labs
from wardsight.operators.cultures import (
    resistance_by_pair,
    build_resistance_target,
    filter_susceptibility_tests,
)
from wardsight.operators.exposure import DrugPanel, exposure_by_antibiotic
from wardsight.operators.labs import (
    get_panel_labs,
    filter_panel_results,
    running_lab_features,
)
from wardsight.runtime import resolve_output_dir
from wardsight.sources.tables import read_table, stream_table
from wardsight.streaming.sinks import ResumableStream

FILES_PER_BATCH = 10_000


def stream_lab_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Incrementally update each admission's first and peak lab values, including late-arriving results."""
    panel_df = read_table(spark, data_dir, "lab_panel")
    events_df = stream_table(spark, data_dir, "labevents", files_per_batch)
    results_df = filter_panel_results(
        events_df, read_table(spark, data_dir, "d_labitems"), panel_df
    )
    sink = ResumableStream(
        resolve_output_dir(spark, output_dir, "stream_lab_features"), poll_every
    )
    return pack_labs(
        sink.upsert(
            running_lab_features(results_df, get_panel_labs(panel_df)), ["hadm_id"]
        )
    )


def stream_resistance_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Incrementally update each admission's resistance label and organism list from streaming culture results."""
    target_df = build_resistance_target(
        stream_table(spark, data_dir, "microbiologyevents", files_per_batch),
        F.min(when(is_resistant(), col("culture_time"))).alias("first_resistant_time"),
        count("*").alias("event_count"),
    ).select("hadm_id", LABEL, "first_resistant_time", *CULTURE_LISTS, "event_count")
    sink = ResumableStream(
        resolve_output_dir(spark, output_dir, "stream_resistance_target"), poll_every
    )
    return sink.upsert(target_df, ["hadm_id"])


def stream_resistance_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Incrementally update monthly resistance rates per antibiotic and organism from streaming culture results."""
    tests_df = filter_susceptibility_tests(
        stream_table(spark, data_dir, "microbiologyevents", files_per_batch)
    )
    month_col = trunc(to_date("culture_time"), "month").alias("culture_month")
    rates_df = resistance_by_pair(
        tests_df.filter("culture_time IS NOT NULL"), month_col
    )
    sink = ResumableStream(
        resolve_output_dir(spark, output_dir, "stream_resistance_rates"), poll_every
    )
    return sink.upsert(rates_df, ["culture_month", "antibiotic_tested", "organism"])


def stream_antibiotic_exposure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Incrementally update total exposure hours per admission and antibiotic from streaming prescriptions."""
    panel = DrugPanel.from_table(read_table(spark, data_dir, "drug_panel"))
    exposure_df = exposure_by_antibiotic(
        stream_table(spark, data_dir, "prescriptions", files_per_batch), panel
    )
    sink = ResumableStream(
        resolve_output_dir(spark, output_dir, "stream_antibiotic_exposure"), poll_every
    )
    return sink.upsert(exposure_df, ["hadm_id", "antibiotic"])


def stream_case_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
    model: Scorer | str | None = None,
) -> DataFrame:
    """Score a stream of prepared cases with a saved model and append each prediction exactly once."""
    scorer = resolve_model(spark, data_dir, model)
    schema = {CASE_KEY: "bigint", **dict.fromkeys(scorer.features, "double")}
    cases_df = stream_table(spark, data_dir, "training_set", files_per_batch, schema)
    scored_df = scorer.score(cases_df).select(CASE_KEY, "p1", "prediction")
    return ResumableStream(
        resolve_output_dir(spark, output_dir, "stream_case_scoring"), poll_every
    ).append(scored_df)
