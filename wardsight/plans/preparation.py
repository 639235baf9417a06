"""Jobs that turn the admission export into a balanced, all-numeric training set, end to end or step by step."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from wardsight.clinical import (
    CASE_KEY,
    CATEGORICAL_COLUMNS,
    LAB_SUFFIXES,
    LABEL,
    MISSING_SUFFIX,
    NUMERIC_DEMOGRAPHICS,
)
from wardsight.functions.columns import (
    columns_except,
    columns_with_suffix,
    double_array,
    select_columns,
    string_array,
)
from wardsight.operators import sampling
from wardsight.operators.chained_imputation import ChainedImputer
from wardsight.operators.classes import class_counts
from wardsight.operators.cohort import pack_labs
from wardsight.operators.encoding import CategoryEncoder, group_rare_levels
from wardsight.operators.imputation import MedianImputer
from wardsight.operators.missingness import (
    empty_columns,
    missing_counts,
    with_missing_indicators,
)
from wardsight.operators.summaries import column_summary
from wardsight.runtime import (
    checkpoint_df,
    run_concurrently,
    resolve_output_dir,
    create_literal_df,
    repartition_for_parallelism,
)
from wardsight.sources.csv_files import (
    to_indexed_tables,
    read_csv,
    read_training_files,
    write_csvs,
    write_reports,
)
from wardsight.sources.schemas import SCHEMAS
from wardsight.sources.tables import read_table

IMPUTERS = ("median", "iterative")

_ID_AND_LABEL_COLUMNS = ("row_index", "hadm_id", LABEL)


def get_measurement_columns(matrix: DataFrame) -> list[str]:
    """Return the numeric columns that may have missing values: age, length of stay, the death flag and the labs."""
    return [
        name
        for name in matrix.columns
        if name in NUMERIC_DEMOGRAPHICS or name.endswith(LAB_SUFFIXES)
    ]


def with_lab_indicators(matrix: DataFrame) -> DataFrame:
    """Add missing indicators for the labs, since not ordering a test is itself a clinical signal."""
    return with_missing_indicators(matrix, columns_with_suffix(matrix, LAB_SUFFIXES))


def fit_chained_imputer(matrix: DataFrame, max_sweeps: int = 10) -> ChainedImputer:
    """Fit a chained-regression imputer on the measurements, using lab missingness as an additional predictor."""
    labs = columns_with_suffix(matrix, LAB_SUFFIXES)
    return ChainedImputer.fit(
        matrix,
        get_measurement_columns(matrix),
        informative_gaps=labs,
        max_sweeps=max_sweeps,
    )


def validate_imputer_name(name: str) -> None:
    """Raise ``ValueError`` for an unknown imputer name, so that jobs fail fast."""
    if name not in IMPUTERS:
        raise ValueError(f"Unknown imputer {name}; choose from {', '.join(IMPUTERS)}")


@dataclass(frozen=True)
class BalancedCohort:
    """A class-balanced sample of a matrix, before imputation.

    ``rows`` holds ``row_index``, ``hadm_id``, the label, the measurements and non-null 0/1 flags.
    """

    matrix: DataFrame
    rows: DataFrame
    empty_columns: list[str]

    @classmethod
    def draw(
        cls,
        matrix: DataFrame,
        rows_per_class: int | None = None,
        seed: int = sampling.SEED,
        encode: Sequence[str] = (),
    ) -> BalancedCohort:
        """Draw a balanced sample, dropping empty, text and extra ID columns and adding missing indicators.

        Categorical columns listed in ``encode`` are kept as dummy variables.
        """
        selected_df = select_columns(
            matrix, ["hadm_id", LABEL, *get_measurement_columns(matrix), *encode]
        )
        empty_column_names, sampled_df = run_concurrently(
            matrix.sparkSession,
            lambda: empty_columns(missing_counts(matrix)),
            lambda: checkpoint_df(
                sampling.balanced_sample(
                    selected_df, "hadm_id", LABEL, rows_per_class, seed
                )
            ),
        )
        rows = with_lab_indicators(
            sampled_df.drop(*set(empty_column_names).difference(encode))
        )
        if encode:
            rows = CategoryEncoder(matrix, encode).with_dummies(rows)
        return cls(matrix, rows, empty_column_names)

    def filled_by_medians(self) -> DataFrame:
        """Return the rows with missing values imputed with each column's sample median."""
        return self._filled(
            MedianImputer.fit(self.rows, get_measurement_columns(self.rows))
        )

    def filled_by_regressions(self) -> DataFrame:
        """Return the rows with missing values imputed by chained regressions on the sample's other features."""
        return checkpoint_df(self._filled(fit_chained_imputer(self.rows)))

    def save_filled(self, output_dir: str, imputer: str = "median") -> DataFrame:
        """Impute with one of ``IMPUTERS``, write ``features``, ``target`` and the reports, and return the rows."""
        validate_imputer_name(imputer)
        imputed_df = (
            self.filled_by_medians()
            if imputer == "median"
            else self.filled_by_regressions()
        )
        outputs = split_features_and_target(imputed_df)
        run_concurrently(
            imputed_df.sparkSession,
            lambda: write_csvs(output_dir, outputs),
            lambda: self.write_reports(output_dir),
        )
        return imputed_df

    def write_reports(self, output_dir: str) -> None:
        """Write reports of the columns dropped as empty and the class counts before balancing."""
        empty_columns_df = create_literal_df(
            self.rows.sparkSession,
            [(name,) for name in self.empty_columns],
            "column_name string",
        )
        write_reports(
            output_dir,
            empty_columns=empty_columns_df,
            class_counts=class_counts(self.matrix, LABEL),
        )

    def _filled(self, imputer: MedianImputer | ChainedImputer) -> DataFrame:
        return imputer.transform(self.rows).drop(*imputer.unobserved)


def split_features_and_target(imputed_df: DataFrame) -> dict[str, DataFrame]:
    """Split an imputed sample into the ``features`` and ``target`` tables for modelling, keyed by ``row_index``."""
    return to_indexed_tables(imputed_df.drop("hadm_id"), "row_index")


def ingest_export(
    spark: SparkSession, export_csv: str, multiline: bool = True
) -> DataFrame:
    """Read a warehouse CSV export into a typed table, with the labs as arrays and empty fields and NaN as null.

    Pass ``multiline=False`` if no value contains a line break, so that a single large file is parsed in parallel.
    """
    return pack_labs(
        read_csv(spark, export_csv, SCHEMAS["cohort_export"], multiline=multiline)
    )


def prepare_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_csv: str | None = None,
    rows_per_class: int | None = None,
    seed: int = sampling.SEED,
    encode: Sequence[str] = (),
    imputer: str = "median",
    multiline: bool = True,
) -> DataFrame:
    """Turn the export into a class-balanced, all-numeric training set with missing indicators and median imputation.

    Reads ``export_csv`` instead of the export table if given, with ``multiline`` as in ``ingest_export``. The
    ``imputer`` may also be ``iterative``. Writes ``features`` and ``target`` as indexed CSV, with reports on the
    dropped columns and class counts; any modelling job accepts that directory as input. Returns one row per case
    and feature.
    """
    validate_imputer_name(imputer)
    cohort = BalancedCohort.draw(
        _read_export(spark, data_dir, export_csv, multiline),
        rows_per_class,
        seed,
        encode,
    )
    imputed_df = cohort.save_filled(
        resolve_output_dir(spark, output_dir, "prepare_training_set"), imputer
    )
    features = columns_except(imputed_df, *_ID_AND_LABEL_COLUMNS)
    return _explode_features(
        imputed_df.select(
            *_ID_AND_LABEL_COLUMNS, double_array(features).alias("feature_value")
        ),
        features,
    )


def prepare_training_set_iterative(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_csv: str | None = None,
    rows_per_class: int | None = None,
    seed: int = sampling.SEED,
    multiline: bool = True,
) -> DataFrame:
    """Apply both median and chained-regression imputation to the same balanced sample, for comparison.

    Writes ``features_median``, ``features_iterative`` and ``target`` as CSV with the same leading index, and returns
    both values for every case and feature.
    """
    cohort = BalancedCohort.draw(
        _read_export(spark, data_dir, export_csv, multiline), rows_per_class, seed
    )
    median_df, iterative_df = run_concurrently(
        spark, cohort.filled_by_medians, cohort.filled_by_regressions
    )
    outputs = {
        "features_median": split_features_and_target(median_df)["features"],
        "features_iterative": split_features_and_target(iterative_df)["features"],
        "target": split_features_and_target(median_df)["target"],
    }
    output_path = resolve_output_dir(
        spark, output_dir, "prepare_training_set_iterative"
    )
    run_concurrently(
        spark,
        lambda: write_csvs(output_path, outputs),
        lambda: cohort.write_reports(output_path),
    )
    features = columns_except(median_df, *_ID_AND_LABEL_COLUMNS)
    joined_df = median_df.select(
        *_ID_AND_LABEL_COLUMNS, double_array(features).alias("median_value")
    ).join(
        iterative_df.select(
            "row_index", double_array(features).alias("iterative_value")
        ),
        "row_index",
    )
    return _explode_features(joined_df, features)


def indexed_csv_handover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training set as separate ``features`` and ``target`` CSV files, and verify that they join back.

    Returns each feature's range and mean per class, as read back from the files.
    """
    cases = read_table(spark, data_dir, "training_set")
    features = columns_except(cases, CASE_KEY, LABEL)
    output_path = resolve_output_dir(spark, output_dir, "indexed_csv_handover")
    write_csvs(
        output_path,
        to_indexed_tables(
            repartition_for_parallelism(cases, CASE_KEY, rows_per_task=2_000)
        ),
    )
    reloaded_df = read_training_files(
        spark, f"{output_path}/features", f"{output_path}/target", required=features
    )
    return column_summary(
        reloaded_df, features, ["min_value", "mean_value", "max_value"], by=[LABEL]
    )


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indicators of which labs were never measured, for every admission."""
    flagged_df = with_lab_indicators(read_table(spark, data_dir, "cohort_export"))
    return pack_labs(
        select_columns(
            flagged_df, ["hadm_id", *columns_with_suffix(flagged_df, [MISSING_SUFFIX])]
        )
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the export's missing numeric values with each column's exact median."""
    measurements = _read_export_measurements(spark, data_dir)
    return pack_labs(
        MedianImputer.fit(
            measurements, get_measurement_columns(measurements)
        ).transform(measurements)
    )


def impute_median_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Impute the export's missing numeric values with approximate medians, computed in a single scan."""
    measurements = _read_export_measurements(spark, data_dir)
    return pack_labs(
        MedianImputer.fit_approximately(
            measurements, get_measurement_columns(measurements), rank_error
        ).transform(measurements)
    )


def impute_iterative(
    spark: SparkSession, data_dir: str, max_sweeps: int = 10
) -> DataFrame:
    """Impute the export's missing numeric values by chained regressions on the admission's other values."""
    measurements = _read_export_measurements(spark, data_dir)
    return pack_labs(
        fit_chained_imputer(measurements, max_sweeps).transform(
            repartition_for_parallelism(measurements, "hadm_id")
        )
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the export's four categorical columns, dropping the first level of each.

    Returns one row per admission and dummy variable.
    """
    export = read_table(spark, data_dir, "cohort_export")
    return CategoryEncoder(export, CATEGORICAL_COLUMNS).dummy_rows(export, "hadm_id")


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the export's four categorical columns as integer codes that depend only on which levels occur."""
    export = read_table(spark, data_dir, "cohort_export").select(
        "hadm_id", *CATEGORICAL_COLUMNS
    )
    return (
        CategoryEncoder(export, CATEGORICAL_COLUMNS)
        .with_codes(export)
        .drop(*CATEGORICAL_COLUMNS)
    )


def group_rare_categories(
    spark: SparkSession, data_dir: str, column: str = "race", min_share: float = 0.01
) -> DataFrame:
    """Merge the levels of ``column`` that cover less than ``min_share`` of the export's rows into one group."""
    grouped_df = group_rare_levels(
        read_table(spark, data_dir, "cohort_export"), column, min_share
    )
    return grouped_df.select("hadm_id", column, "level_rows", f"{column}_group")


def _read_export(
    spark: SparkSession, data_dir: str, export_csv: str | None, multiline: bool
) -> DataFrame:
    if export_csv:
        return checkpoint_df(
            read_csv(spark, export_csv, SCHEMAS["cohort_export"], multiline=multiline)
        )
    return read_table(spark, data_dir, "cohort_export")


def _read_export_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    export = read_table(spark, data_dir, "cohort_export")
    return select_columns(export, ["hadm_id", *get_measurement_columns(export)])


def _explode_features(cases: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode array columns aligned with ``features`` into one row per case and feature."""
    value_exprs = [
        f"{name}[place] AS {name}"
        for name in columns_except(cases, *_ID_AND_LABEL_COLUMNS)
    ]
    exploded_df = cases.select(
        "*", posexplode(string_array(features)).alias("place", "feature")
    )
    return exploded_df.selectExpr(
        "row_index", "feature", "hadm_id", LABEL, *value_exprs
    )
