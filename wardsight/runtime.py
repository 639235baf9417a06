"""Helpers for running jobs safely on a cluster: shared directories, reliable checkpoints and size checks."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SMALL_TABLE_ROWS = 100_000
"""Maximum row count for a narrow table that is broadcast or collected as configuration."""


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wardsight-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this run under the checkpoint directory."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_checkpoint_dir(spark)}/wardsight/{job_name}-{uuid.uuid4().hex[:12]}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow table of at most ``max_rows`` rows. Larger tables are left to a shuffle join."""
    return broadcast(df) if df.count() <= max_rows else df


def collect_small(
    df: DataFrame, description: str, max_rows: int = SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect a configuration or summary table to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {description}")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of parameters or statistics, embedded in the query plan so reading it launches no tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialise_report(report_df: DataFrame, description: str) -> DataFrame:
    """Materialise a small report on the driver, so that writing and returning it does not rescan the source data."""
    return create_literal_df(
        report_df.sparkSession, collect_small(report_df, description), report_df.schema
    )


def repartition_for_parallelism(
    df: DataFrame, partition_key: str, rows_per_task: int = 10_000
) -> DataFrame:
    """Repartition ``df`` before expensive per-row work, targeting ``rows_per_task`` and at most one partition per core.

    A DataFrame that already has at least one partition per core is returned without a count or shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    num_partitions = min(parallelism, math.ceil(df.count() / rows_per_task))
    return df.repartition(num_partitions, partition_key) if num_partitions > 1 else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
