"""Readers and writers for CSV files with a header: warehouse exports, reports and indexed training sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from wardsight.clinical import CASE_KEY, LABEL
from wardsight.functions.columns import (
    columns_except,
    require_columns,
    require_numeric,
    select_columns,
)
from wardsight.operators.missingness import missing_to_null
from wardsight.runtime import checkpoint_df, run_concurrently
from wardsight.sources.schemas import schema_to_ddl

# Use standard double-quote escaping and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition to a new directory. Nulls become empty fields; numbers keep full precision."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def write_csvs(output_dir: str, tables: Mapping[str, DataFrame]) -> None:
    """Write several tables concurrently, each to ``<output_dir>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        *(
            partial(write_csv, df, f"{output_dir}/{name}")
            for name, df in tables.items()
        ),
    )


def write_reports(folder: str, **reports: DataFrame) -> None:
    """Write small reports (one row per class, column or model), each as a single CSV file in ``<folder>/<name>``."""
    write_csvs(
        folder, {name: report.repartition(1) for name, report in reports.items()}
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files, matching ``schema`` columns by header name, or inferring the schema if none is given.

    Empty fields and NaN become null. A type mismatch or an inconsistent header fails the job. Multiline CSV is
    not splittable, so each file is parsed by a single task and large files are repartitioned afterwards.
    Pass ``multiline=False`` if no values contain line breaks, so that Spark can parse each file in parallel.
    """
    reader = _build_csv_reader(spark, multiline)
    if schema is None:
        df = reader.csv(path, inferSchema=True)
    else:
        header_df = reader.csv(path)
        require_columns(header_df, schema, path)
        typed_df = reader.schema(
            schema_to_ddl(
                {name: schema.get(name, "string") for name in header_df.columns}
            )
        ).csv(path)
        df = select_columns(typed_df, schema)
    if multiline and (num_splits := spark.read.text(path).rdd.getNumPartitions()) > len(
        df.inputFiles()
    ):
        df = df.repartition(num_splits)
    return missing_to_null(df)


def to_indexed_tables(
    df: DataFrame, index_col: str = CASE_KEY, label_col: str = LABEL
) -> dict[str, DataFrame]:
    """Split a training set into ``features`` and ``target`` tables, each with the row index as its first column."""
    feature_cols = columns_except(df, index_col, label_col)
    require_numeric(df, feature_cols)
    return {
        "features": select_columns(df, [index_col, *feature_cols]),
        "target": df.select(index_col, label_col),
    }


def read_indexed_csv(
    spark: SparkSession, path: str, index_col: str = CASE_KEY
) -> DataFrame:
    """Read an all-numeric CSV whose first column is a row index, renaming that column to ``index_col``."""
    reader = _build_csv_reader(spark, multiline=False)
    first_col, *value_cols = reader.csv(path).columns
    schema = schema_to_ddl({first_col: "bigint", **dict.fromkeys(value_cols, "double")})
    # Spark names an unnamed index column _c0, which would then fail header validation.
    return (
        reader.schema(schema)
        .csv(path, enforceSchema=first_col == "_c0")
        .withColumnRenamed(first_col, index_col)
    )


def read_training_files(
    spark: SparkSession,
    features_path: str,
    target_path: str,
    required: Sequence[str] = (),
    label_col: str = LABEL,
) -> DataFrame:
    """Join a feature file to its target file on the row index, returning ``row_id``, the features and the label.

    Fails if a ``required`` feature is missing, a value is non-numeric, or an index is duplicated or unmatched.
    """
    features_df = read_indexed_csv(spark, features_path)
    target_df = read_indexed_csv(spark, target_path)
    require_numeric(features_df, required, features_path)
    require_columns(target_df, [label_col], target_path)
    labels_df = target_df.groupBy(CASE_KEY).agg(
        F.max(label_col).cast("int").alias(label_col), count("*").alias("_targets")
    )
    joined_df = checkpoint_df(
        features_df.withColumn("_features", lit(1)).join(labels_df, CASE_KEY, "full")
    )
    count_exprs = [
        count("_features").alias("features"),
        coalesce(F.max("_targets"), lit(0)).alias("targets"),
    ]
    mismatch = (
        joined_df.groupBy(CASE_KEY)
        .agg(*count_exprs)
        .filter("features != 1 OR targets != 1")
        .first()
    )
    if mismatch:
        raise ValueError(
            f"Row index {mismatch[CASE_KEY]} has {mismatch.features} feature rows and {mismatch.targets} target rows;"
            " every index needs exactly one of each"
        )
    return joined_df.drop("_features", "_targets")


def _build_csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, mode="FAILFAST", enforceSchema=False
    )
