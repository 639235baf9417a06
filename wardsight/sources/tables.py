"""Parquet input tables, each a ``<name>.parquet`` file or directory validated against its declared schema."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardsight.runtime import create_literal_df
from wardsight.sources.csv_files import read_training_files
from wardsight.sources.folders import StoragePath, input_files
from wardsight.sources.presets import PRESETS
from wardsight.sources.schemas import (
    SCHEMAS,
    schema_to_ddl,
    build_training_schema,
    enforce_schema,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and enforce its declared schema.

    A missing panel or vocabulary falls back to its preset. A missing ``training_set`` table falls back to the indexed
    CSV files ``features`` and ``target``, so a preparation job's output can be used as a modelling job's input.
    """
    path = f"{data_dir}/{name}.parquet"
    csv_paths = (f"{data_dir}/features", f"{data_dir}/target")
    if name in PRESETS and not StoragePath(spark, path).exists():
        logging.getLogger(__name__).warning(
            "%s does not exist; using the standard %s", path, name
        )
        return create_literal_df(spark, PRESETS[name], schema_to_ddl(SCHEMAS[name]))
    if (
        name == "training_set"
        and not StoragePath(spark, path).exists()
        and StoragePath(spark, csv_paths[0]).exists()
    ):
        return read_training_files(spark, *csv_paths)
    raw_df = spark.read.parquet(path)
    return enforce_schema(
        raw_df,
        (
            build_training_schema(raw_df.columns)
            if name == "training_set"
            else SCHEMAS[name]
        ),
        name,
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int,
    schema: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table as a stream that processes each existing or new file once, including files in subdirectories.

    Files are read with ``schema``, or the table's declared schema by default, so the directory may start out empty.
    """
    path = f"{data_dir}/{name}.parquet"
    schema = schema or SCHEMAS[name]
    # Spark silently reads missing columns as nulls, so validate the schema against an existing file if there is one.
    if existing_files := input_files(
        spark.read.schema(schema_to_ddl(schema)).parquet(path, recursiveFileLookup=True)
    ):
        enforce_schema(spark.read.parquet(unquote(existing_files[0])), schema, name)
    if not StoragePath(spark, path).is_folder():
        # Spark can only stream a single file if its path is a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema_to_ddl(schema)).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(path, recursiveFileLookup=True)


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: str | StructType
) -> DataFrame:
    """Read Parquet directories with a known schema into one DataFrame, which is empty if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_literal_df(spark, [], schema)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a path that must not exist yet, and return the table read back from it."""
    df.write.parquet(path)
    return read_folders(df.sparkSession, [path], df.schema)


class Tables(dict[str, DataFrame]):
    """A mapping of names to the input tables in a directory, each loaded lazily on first access.

    Jobs accept any mapping of names to DataFrames in its place. Assign an entry to override a table, such
    as a panel, or to read it from a catalog.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self._spark = spark
        self._data_dir = data_dir

    def __missing__(self, name: str) -> DataFrame:
        self[name] = read_table(self._spark, self._data_dir, name)
        return self[name]
