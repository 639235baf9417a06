"""Test cross-validation of resistance predictions for susceptibility tests, with folds grouped by admission."""

import pyarrow as pa
import pytest

from tests.awkward import copy_tables
from tests.support import pairwise_auc, run_sql, read_csv_folder, read_parquet_table
from wardsight.plans.extraction_sql import SUSCEPTIBILITY_MATRIX_SQL
from wardsight.plans.susceptibility import susceptibility_cross_validation


def test_cross_validation_groups_folds_by_admission_and_meets_min_auc(
    spark, data_dir, tmp_path
):
    predictions = susceptibility_cross_validation(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    fold_sizes = predictions.groupby("fold").size()
    assert sorted(predictions.hadm_id) == sorted(
        run_sql(data_dir, SUSCEPTIBILITY_MATRIX_SQL)["hadm_id"].to_pylist()
    )
    assert predictions.groupby("hadm_id").fold.nunique().max() == 1
    assert (
        len(fold_sizes) == 5
        and fold_sizes.max() - fold_sizes.min()
        <= predictions.groupby("hadm_id").size().max()
    )
    assert pairwise_auc(predictions.p1, predictions.is_resistant) >= 0.64
    accuracy = (
        (predictions.prediction == predictions.is_resistant)
        .groupby(predictions.fold)
        .mean()
    )
    assert list(
        read_csv_folder(tmp_path / "metrics").sort_values("fold").accuracy
    ) == pytest.approx(list(accuracy))


def test_held_out_labels_and_labs_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    before = susceptibility_cross_validation(spark, tiny_dir, folds=2).toPandas()
    first_fold_ids = set(before[before.fold == 0].hadm_id)
    # Perturb the first fold: mark every result as resistant and overwrite the lab values of its largest admission.
    cultures = read_parquet_table(tiny_dir, "microbiologyevents")
    culture_rows = [
        (
            row | {"interpretation": "R"}
            if row["hadm_id"] in first_fold_ids and row["interpretation"] is not None
            else row
        )
        for row in cultures.to_pylist()
    ]
    largest_hadm_id = before[before.fold == 0].hadm_id.mode()[0]
    labs = read_parquet_table(tiny_dir, "labevents")
    lab_rows = [
        row | {"valuenum": 999.0} if row["hadm_id"] == largest_hadm_id else row
        for row in labs.to_pylist()
    ]
    overrides = {
        "microbiologyevents": pa.Table.from_pylist(culture_rows, cultures.schema),
        "labevents": pa.Table.from_pylist(lab_rows, labs.schema),
    }
    after = susceptibility_cross_validation(
        spark, copy_tables(tiny_dir, tmp_path, **overrides), folds=2
    ).toPandas()
    before, after = (
        scores[scores.hadm_id != largest_hadm_id] for scores in (before, after)
    )
    unchanged = [
        sorted(before[before.fold == fold].p1) == sorted(after[after.fold == fold].p1)
        for fold in (0, 1)
    ]
    assert unchanged == [True, False]
