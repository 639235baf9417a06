"""Tests for missingness profiling, categorical encoding, imputation and the training set preparation jobs."""

import numpy as np
import pandas as pd
import pytest

from tests.support import read_csv_folder, read_parquet_table
from wardsight.clinical import (
    CATEGORICAL_COLUMNS,
    LABS,
    NUMERIC_DEMOGRAPHICS,
    lab_columns,
)
from wardsight.functions.columns import SchemaError
from wardsight.operators import missingness
from wardsight.operators.chained_imputation import ChainedImputer
from wardsight.operators.encoding import CategoryEncoder
from wardsight.operators.imputation import MedianImputer
from wardsight.plans import exploration, preparation
from wardsight.runtime import create_literal_df
from wardsight.sources.csv_files import write_csv
from wardsight.sources.tables import read_table

NUMERIC_COLUMNS = [*NUMERIC_DEMOGRAPHICS, *lab_columns()]


def read_numeric_export(input_dir):
    return (
        read_parquet_table(input_dir, "cohort_export")
        .to_pandas()
        .set_index("hadm_id")[NUMERIC_COLUMNS]
        .astype(float)
        .sort_index()
    )


def unpack_lab_columns(df):
    pdf = df.toArrow().to_pandas().set_index("hadm_id").sort_index()
    lab_values = {
        f"{lab}_{stat}": values
        for stat in ("first", "max")
        for lab, values in zip(LABS, np.stack(pdf[f"lab_{stat}"]).T)
    }
    return pdf.join(pd.DataFrame(lab_values, index=pdf.index))[NUMERIC_COLUMNS]


def impute_row_by_row(pdf, max_sweeps=10, tolerance=1e-3):
    """Impute with a naive reference implementation of chained regression that fits directly on the rows."""
    observed_pdf = pdf.dropna(axis=1, how="all")
    indicators = observed_pdf.filter(regex="_(first|max)$").isna().to_numpy(float)
    is_missing = observed_pdf.isna().to_numpy()
    values = observed_pdf.fillna(observed_pdf.mean()).to_numpy()
    for _ in range(max_sweeps):
        previous_values = values.copy()
        for col_index in np.argsort(is_missing.sum(axis=0), kind="stable"):
            is_observed = ~is_missing[:, col_index]
            predictors = np.hstack([np.delete(values, col_index, axis=1), indicators])
            target = values[is_observed, col_index]
            predictors -= predictors[is_observed].mean(axis=0)
            normal_matrix = predictors[is_observed].T @ predictors[
                is_observed
            ] + np.eye(predictors.shape[1])
            coefficients = np.linalg.solve(
                normal_matrix, predictors[is_observed].T @ (target - target.mean())
            )
            values[~is_observed, col_index] = (
                predictors[~is_observed] @ coefficients + target.mean()
            )
        if np.abs(values - previous_values).max() < tolerance * observed_pdf.abs().max(
            axis=None
        ):
            break
    return pd.DataFrame(values, pdf.index, observed_pdf.columns).reindex(
        columns=pdf.columns
    )


def test_missing_pct_rounds_half_to_even_and_empty_columns_use_exact_counts(spark):
    df = spark.range(16).selectExpr(
        "nullif(id, 0) AS one", "IF(id < 3, '', ' ') AS three", "id AS none"
    )
    profile = missingness.missing_profile(df).collect()
    assert sorted(profile) == [("one", 1, 6.2, False, 2), ("three", 3, 18.8, False, 1)]
    sparse_df = spark.range(10_000).selectExpr(
        "IF(id = 0, 1D, NULL) AS rare", "double('NaN') AS no"
    )
    counts_df = missingness.missing_counts(sparse_df)
    assert [row.missing_pct for row in counts_df.collect()] == [100.0, 100.0]
    assert missingness.empty_columns(counts_df) == ["no"]


def test_histogram_bins_by_rounded_percentage(spark):
    null_counts = (0, 1, 1_996, 2_000, 8_000, 10_000)
    df = spark.range(10_000).selectExpr(
        *(f"IF(id < {n}, NULL, 1) AS c{n}" for n in null_counts)
    )
    histogram = missingness.missing_histogram(missingness.missing_counts(df)).collect()
    assert [row.column_count for row in sorted(histogram)] == [1, 2, 0, 0, 2]


def test_missingness_report_writes_export_without_empty_columns(
    spark, tiny_dir, tmp_path
):
    exploration.missingness_report(spark, tiny_dir, str(tmp_path))
    export_pdf = read_parquet_table(tiny_dir, "cohort_export").to_pandas()
    assert list(read_csv_folder(tmp_path / "empty_columns").column_name) == list(
        export_pdf.columns[export_pdf.isna().all()]
    )
    assert (
        read_parquet_table(tmp_path, "nonempty_export").shape
        == export_pdf.dropna(axis=1, how="all").shape
    )


def test_dummy_encoding_drops_first_level_and_ignores_unseen_levels(spark):
    encoder = CategoryEncoder(
        create_literal_df(spark, [("b",), ("A",), ("B",), (None,), ("",)], "g string"),
        ["g"],
    )
    encoded_df = encoder.with_dummies(
        create_literal_df(
            spark, [("b",), ("A",), ("B",), (None,), ("new",)], "g string"
        )
    )
    assert encoded_df.columns == ["g_B", "g_b_"]
    assert encoded_df.collect() == [(0, 1), (0, 0), (1, 0), (0, 0), (0, 0)]


def test_high_cardinality_encoding_matches_broadcast_encoding(spark, awkward_dir):
    export_df = read_table(spark, awkward_dir, "cohort_export").select(
        "hadm_id", *CATEGORICAL_COLUMNS
    )
    local_encoder = CategoryEncoder(export_df, CATEGORICAL_COLUMNS)
    distributed_encoder = CategoryEncoder(
        export_df, CATEGORICAL_COLUMNS, max_local_levels=3
    )
    assert set(local_encoder.with_codes(export_df).collect()) == set(
        distributed_encoder.with_codes(export_df).collect()
    )
    assert set(local_encoder.dummy_rows(export_df, "hadm_id").collect()) == set(
        distributed_encoder.dummy_rows(export_df, "hadm_id").collect()
    )


def test_imputer_rejects_string_columns(spark):
    with pytest.raises(SchemaError, match=r"not numeric: x \(string\)"):
        MedianImputer.fit(spark.range(1).selectExpr("'a' AS x"), ["x"])


def test_approximate_medians_are_within_rank_tolerance(spark, data_dir):
    export_pdf = read_numeric_export(data_dir)
    imputed_pdf = unpack_lab_columns(preparation.impute_median_approx(spark, data_dir))
    pd.testing.assert_frame_equal(imputed_pdf.where(export_pdf.notna()), export_pdf)
    for name in export_pdf.columns[export_pdf.isna().any() & export_pdf.notna().any()]:
        (fill_value,), observed = (
            imputed_pdf[name][export_pdf[name].isna()].unique(),
            export_pdf[name].dropna(),
        )
        assert (
            max((observed < fill_value).mean(), (observed > fill_value).mean()) <= 0.505
        )


def test_chained_imputer_recovers_linear_relationship_and_imputes_unseen_data(spark):
    rows = [(1, 3.0, None), (2, 5.0, None), (3, 7.0, None), (4, None, None)]
    df = create_literal_df(spark, rows, "x int, y double, z double")
    imputer = ChainedImputer.fit(df, ["x", "y", "z"], penalty=0.0)
    assert imputer.unobserved == ["z"]
    assert imputer.transform(df).collect()[3] == (4.0, pytest.approx(9.0), None)
    unseen_df = create_literal_df(spark, [(10, float("nan"), None)], df.schema)
    assert imputer.transform(unseen_df).first().y == pytest.approx(21.0)


@pytest.mark.parametrize("tolerance", [0.0, 0.02])
def test_chained_imputer_matches_reference_across_multiple_blocks(spark, tolerance):
    rng = np.random.default_rng(1)
    values = (
        rng.normal(size=(40_000, 1))
        + rng.normal(size=(40_000, 7)) * np.arange(1, 8) / 4
    )
    values[:, 2] += 50
    pdf = pd.DataFrame(
        np.where(rng.random(values.shape) < 0.3, np.nan, values),
        columns=list("abcdefg"),
    )
    df = spark.createDataFrame(pdf.reset_index())
    imputed_pdf = (
        ChainedImputer.fit(df, list(pdf), max_sweeps=4, tolerance=tolerance)
        .transform(df)
        .toPandas()
    )
    expected_pdf = impute_row_by_row(pdf, 4, tolerance)
    np.testing.assert_allclose(
        imputed_pdf.set_index("index").sort_index(), expected_pdf, atol=1e-9
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_iterative_imputation_matches_reference(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    export_pdf = read_numeric_export(input_dir)
    imputed_pdf = unpack_lab_columns(preparation.impute_iterative(spark, input_dir))
    pd.testing.assert_frame_equal(
        imputed_pdf.where(export_pdf.notna()), export_pdf, check_exact=True
    )
    pd.testing.assert_frame_equal(
        imputed_pdf, impute_row_by_row(export_pdf), rtol=1e-6, atol=1e-6
    )


def test_training_set_is_balanced_imputed_and_saved(spark, awkward_dir, tmp_path):
    long_pdf = preparation.prepare_training_set(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    cases_pdf = (
        long_pdf[["row_index", "hadm_id", "had_resistance"]]
        .drop_duplicates()
        .sort_values("row_index")
    )
    class_counts = (
        read_parquet_table(awkward_dir, "cohort_export")
        .to_pandas()
        .had_resistance.value_counts()
    )
    assert list(cases_pdf.row_index) == list(range(2 * class_counts.min()))
    assert (
        list(cases_pdf.had_resistance)
        == [0] * class_counts.min() + [1] * class_counts.min()
    )

    export_pdf = read_numeric_export(awkward_dir)
    sample_pdf = export_pdf.dropna(axis=1, how="all").loc[cases_pdf.hadm_id]
    indicators_pdf = (
        sample_pdf.filter(regex="_(first|max)$")
        .isna()
        .astype(float)
        .add_suffix("_missing")
    )
    expected_pdf = (
        sample_pdf.fillna(sample_pdf.median()).dropna(axis=1).join(indicators_pdf)
    )
    assert set(long_pdf.feature) == set(expected_pdf.columns)
    wide_pdf = long_pdf.pivot(
        index="row_index", columns="feature", values="feature_value"
    )
    np.testing.assert_allclose(wide_pdf[expected_pdf.columns], expected_pdf)

    features_pdf = read_csv_folder(tmp_path / "features")
    assert list(features_pdf.columns) == ["row_index", *expected_pdf.columns]
    np.testing.assert_allclose(
        features_pdf.set_index("row_index").sort_index(), expected_pdf
    )
    assert list(
        read_csv_folder(tmp_path / "target").sort_values("row_index").had_resistance
    ) == list(cases_pdf.had_resistance)
    assert set(read_csv_folder(tmp_path / "empty_columns").column_name) == set(
        export_pdf.columns[export_pdf.isna().all()]
    )
    assert dict(read_csv_folder(tmp_path / "class_counts").values) == dict(class_counts)


def test_preparation_supports_csv_input_and_categorical_encoding(
    spark, tiny_dir, tmp_path
):
    write_csv(read_table(spark, tiny_dir, "cohort_export"), str(tmp_path / "export"))
    from_table_df = preparation.prepare_training_set(spark, tiny_dir, rows_per_class=3)
    from_csv_df = preparation.prepare_training_set(
        spark,
        "unused",
        export_csv=str(tmp_path / "export"),
        rows_per_class=3,
        encode=["gender"],
    )
    assert from_table_df.where("feature_value IS NULL").isEmpty()
    assert from_csv_df.where("feature = 'gender_M'").count() == 6
    assert set(from_csv_df.where("feature NOT LIKE 'gender%'").collect()) == set(
        from_table_df.collect()
    )


def test_median_and_iterative_imputation_use_same_sample(spark, data_dir, tmp_path):
    long_pdf = preparation.prepare_training_set_iterative(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    wide_pdf = long_pdf.pivot(index=["row_index", "hadm_id"], columns="feature")
    sample_pdf = (
        read_numeric_export(data_dir)
        .loc[wide_pdf.index.get_level_values("hadm_id")]
        .dropna(axis=1, how="all")
    )
    assert not long_pdf.isna().any(axis=None)
    for strategy, expected_pdf in {
        "median": sample_pdf.fillna(sample_pdf.median()),
        "iterative": impute_row_by_row(sample_pdf),
    }.items():
        saved_pdf = (
            read_csv_folder(tmp_path / f"features_{strategy}")
            .set_index("row_index")
            .sort_index()
        )
        np.testing.assert_allclose(
            wide_pdf[f"{strategy}_value"][sample_pdf.columns],
            expected_pdf,
            rtol=1e-6,
            atol=1e-6,
        )
        np.testing.assert_array_equal(
            saved_pdf, wide_pdf[f"{strategy}_value"][saved_pdf.columns]
        )
    assert sorted(read_csv_folder(tmp_path / "target").row_index) == list(
        range(len(sample_pdf))
    )
