"""Tests for drift detection on data with injected drift."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow as pa

from tests.awkward import copy_tables
from tests.support import read_parquet_table
from wardsight.plans import monitoring
from wardsight.runtime import run_concurrently


def test_flags_concept_drift_but_not_covariate_shift(spark):
    rng = np.random.default_rng(11)
    years = np.repeat([2020, 2021, 2022, 2023, 2024], 4_000)
    model_feature, unused_feature = rng.normal(size=(2, len(years)))
    model_feature += years == 2022
    true_log_odds = np.where(
        years == 2023, -model_feature, model_feature
    ) + 1.5 * unused_feature * (years == 2024)
    scored_pdf = pd.DataFrame(
        {
            "period_start": [date(year, 1, 1) for year in years],
            "known": model_feature,
            "ignored": unused_feature,
            "never_measured": np.nan,
            "p1": 1 / (1 + np.exp(-model_feature)),
            "had_resistance": (rng.logistic(size=len(years)) < true_log_odds).astype(
                int
            ),
        }
    )
    _, shifts_df = monitoring.detect_drift(
        spark.createDataFrame(scored_pdf), ["known", "ignored", "never_measured"], 0.4
    )
    shifts = {(row.period_start.year, row.feature): row for row in shifts_df.collect()}
    assert {year for (year, _), row in shifts.items() if row.drifted} == {2023, 2024}
    assert (
        shifts[2023, "p1"].drifted
        and shifts[2023, "known"].drifted
        and not shifts[2023, "ignored"].drifted
    )
    assert shifts[2024, "ignored"].drifted
    assert shifts[2022, "known"].value_shift > 0.25 > shifts[2023, "known"].value_shift


def test_feed_outage_is_value_shift_and_untestable_periods_are_null(spark):
    rng = np.random.default_rng(12)
    years = np.repeat([2020, 2021, 2022, 2023], [2_000, 2_000, 2_000, 3])
    scored_pdf = pd.DataFrame(
        {
            "period_start": [date(year, 1, 1) for year in years],
            "sodium": np.where(years == 2022, np.nan, rng.normal(size=len(years))),
            "p1": rng.random(len(years)),
            "had_resistance": rng.integers(2, size=len(years)),
        }
    )
    _, shifts_df = monitoring.detect_drift(
        spark.createDataFrame(scored_pdf), ["sodium"], 0.25
    )
    baseline, unchanged, outage, low_volume = sorted(
        shifts_df.where("feature = 'sodium'").collect()
    )
    assert outage.value_shift > 5 and unchanged.value_shift < 0.02
    assert (unchanged.drifted, outage.drifted, outage.tested_share) == (
        False,
        None,
        0,
    ) and unchanged.tested_share > 0.99
    for untested in (baseline, low_volume):
        assert (
            untested.value_shift
            is untested.link_shift
            is untested.link_shift_z
            is untested.drifted
            is None
        )


def test_partner_drift_flags_only_testable_periods(spark, data_dir, tmp_path):
    # Synthetic drift: assign admissions to random years, flip the 2023 labels, and put a single admission in 2024.
    export_table = read_parquet_table(data_dir, "partner_export")
    years = [
        2024,
        *np.random.default_rng(0).integers(2020, 2024, len(export_table) - 1).tolist(),
    ]
    rows = [
        row
        | {
            "admittime": datetime(year, 6, 1),
            "had_resistance": row["had_resistance"] ^ (year == 2023),
        }
        for row, year in zip(export_table.to_pylist(), years)
    ]
    drifted_dir = copy_tables(
        data_dir,
        tmp_path,
        partner_export=pa.Table.from_pylist(rows, export_table.schema),
    )
    report = sorted(
        monitoring.partner_concept_drift(
            spark, drifted_dir, period="year", baseline_share=0.4
        ).collect()
    )
    assert [row.needs_retraining for row in report] == [False, False, False, True, None]
    assert (
        monitoring.partner_feature_drift(spark, drifted_dir, period="year").count()
        == 5 * 69
    )


def test_report_flags_retraining_only_after_concept_drift(spark, data_dir, tmp_path):
    no_drift_pdf = monitoring.concept_drift_report(spark, data_dir).toPandas()
    assert len(no_drift_pdf) == 16 and not no_drift_pdf.needs_retraining.any()

    # Synthetic drift: invert the resistance outcome of admissions in the last year.
    cultures = read_parquet_table(data_dir, "microbiologyevents")
    rows = cultures.to_pylist()
    admissions_pdf = read_parquet_table(data_dir, "admissions").to_pandas()
    last_year_ids = set(
        admissions_pdf[admissions_pdf.admittime.dt.year == 2024].hadm_id
    )
    resistant_ids = {row["hadm_id"] for row in rows if row["interpretation"] == "R"}
    for row in rows:
        if row["hadm_id"] in last_year_ids:
            row["interpretation"] = "S" if row["hadm_id"] in resistant_ids else "R"
    drifted_dir = copy_tables(
        data_dir,
        tmp_path,
        microbiologyevents=pa.Table.from_pylist(rows, cultures.schema),
    )
    quarterly_report, yearly_report, drifted_rows = run_concurrently(
        spark,
        lambda: sorted(monitoring.concept_drift_report(spark, drifted_dir).collect()),
        lambda: sorted(
            monitoring.concept_drift_report(spark, drifted_dir, period="year").collect()
        ),
        lambda: monitoring.feature_drift_report(spark, drifted_dir, period="year")
        .where("drifted")
        .collect(),
    )
    assert [row.needs_retraining for row in quarterly_report] == [False] * 12 + [
        True
    ] * 4
    # The first year is the entire baseline, so there is no reference data to compare it with.
    assert [row.needs_retraining for row in yearly_report] == [None, False, False, True]
    assert yearly_report[3].auc < 0.5 < yearly_report[2].auc
    assert (
        ", ".join(sorted(row.feature for row in drifted_rows))
        == yearly_report[3].drifted_features
    )
    assert "wbc_max" in yearly_report[3].drifted_features
