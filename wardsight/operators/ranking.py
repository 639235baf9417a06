"""Global running totals and row numbers that avoid moving the whole table to a single partition.

Rows are split into ordered partitions. Each partition is numbered independently, then offset by the total of the
preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    pmod,
    row_number,
    spark_partition_id,
)

from wardsight.functions.scalars import seeded_hash
from wardsight.runtime import checkpoint_df, create_literal_df

_HASH_BUCKETS = 16_384


def with_running_total(
    df: DataFrame, order_by: Sequence[str | Column], amount: Column, output_col: str
) -> DataFrame:
    """Add the sum of the integer ``amount`` over all preceding rows. ``order_by`` must have no ties."""
    # Range boundaries are sampled, so checkpoint to keep the partitions identical across both reads.
    partitioned_df = checkpoint_df(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )
    totals = dict(sorted(partitioned_df.groupBy("_slice").agg(F.sum(amount)).collect()))
    offsets = zip(totals, accumulate(totals.values(), initial=0))
    offsets_df = create_literal_df(
        df.sparkSession, offsets, "_slice int, _start bigint"
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.join(broadcast(offsets_df), "_slice")
        .withColumn(output_col, col("_start") + F.sum(amount).over(window) - amount)
        .drop("_slice", "_start")
    )


def row_index(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a 0-based row index, ordered by ``order_by``."""
    return with_running_total(df, order_by, lit(1), output_col)


def with_shuffled_index(
    df: DataFrame, key: str, group: str, seed: int, output_col: str
) -> DataFrame:
    """Add a 0-based index within each non-null ``group``, in a random order that depends only on the seed and keys."""
    key_hash = seeded_hash(seed, "order", key)
    bucketed_df = df.withColumn("_slice", pmod(key_hash, lit(_HASH_BUCKETS)))
    offset = F.sum("count").over(Window.partitionBy(group).orderBy("_slice")) - col(
        "count"
    )
    offsets_df = (
        bucketed_df.groupBy(group, "_slice")
        .count()
        .select(group, "_slice", offset.alias("_start"))
    )
    index = (
        col("_start")
        + row_number().over(Window.partitionBy(group, "_slice").orderBy(key_hash, key))
        - 1
    )
    # Spark underestimates the size of a wide table's keys and would broadcast them all.
    # The window reuses this join's shuffle.
    joined_df = bucketed_df.join(offsets_df.hint("shuffle_hash"), [group, "_slice"])
    return joined_df.withColumn(output_col, index).drop("_slice", "_start")


def rank_report(
    report: DataFrame, value_col: str, name_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based rank to a report with one row per column or model, by ``value_col`` descending, then ``name_col``."""
    return report.withColumn(
        output_col, row_number().over(Window.orderBy(desc(value_col), name_col))
    )
