"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from wardsight.runtime import broadcast_if_small, checkpoint_df
from wardsight.sources.folders import input_files

NUM_SALTS = 64
"""Number of salt values per join key. The salts used by a key are stored as a bitmask in a single long."""

MAX_BROADCAST_KEYS = 1_000_000
"""Maximum number of keys or spans to broadcast to avoid shuffling the texts."""


def select_id_and_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, casting the text to UTF-8 bytes and replacing null with empty bytes."""
    text = coalesce(col(text_col).cast("binary"), lit(b""))
    return docs.select(col(id_col).alias("doc_id"), text.alias("text"))


def column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type for use in a schema string."""
    return df.schema[column].dataType.simpleString()


def row_key(id_col: str, text_col: str) -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(docs: DataFrame, rows_per_task: int = 500) -> DataFrame:
    """Repartition a DataFrame that would use fewer than half of the cores. The check reads no columns."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    if 2 * len(input_files(docs)) > num_cores:
        return docs
    partition_ids = docs.select(spark_partition_id().alias("part"))
    num_rows, num_nonempty_partitions = partition_ids.agg(
        count("*"), count_distinct("part")
    ).first()
    num_tasks = min(num_cores, num_rows // rows_per_task)
    return (
        docs.repartition(num_tasks)
        if num_tasks >= 2 * max(num_nonempty_partitions, 1)
        else docs
    )


def filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join against a single-column DataFrame, broadcasting it only if it is small."""
    name = unique_column_name(docs, "key")
    return docs.join(
        broadcast_if_small(checkpoint_df(keys.toDF(name)), MAX_BROADCAST_KEYS),
        key == col(name),
        how,
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    *aggregates: Column,
    having: Column | str = "true",
) -> DataFrame:
    """Add per-``key`` aggregates to each row, keeping only the groups that satisfy ``having``.

    Equivalent to a window aggregate, but avoids shuffling a whole group to one task: it uses partial aggregation,
    and the join back is salted by ``salt_by``.
    """
    salted_df = _add_salt(df, salt_by)
    return _join_salted(
        salted_df,
        _aggregate_salted(salted_df, key, *aggregates).filter(having),
        key,
        "inner",
    )


def join_skewed_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per ``key``, salting ``df`` by ``salt_by`` to spread hot keys."""
    salted_df = _add_salt(df, salt_by)
    return _join_salted(
        salted_df, _aggregate_salted(salted_df, key).join(lookup_df, key), key, how
    )


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn("_salt", pmod(xxhash64(salt_by), lit(NUM_SALTS)).cast("int"))


def _aggregate_salted(salted_df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    return salted_df.groupBy(key).agg(
        expr("bit_or(shiftleft(1L, _salt))").alias("_salts"), *aggregates
    )


def _join_salted(
    salted_df: DataFrame, summary_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join on key and salt. Summary rows are replicated only for the salts in use, so rare keys add no overhead."""
    used_salts = F.filter(
        sequence(lit(0), lit(NUM_SALTS - 1)), lambda salt: bit_get("_salts", salt) == 1
    )
    replicated_df = summary_df.withColumn("_salt", explode(used_salts)).drop("_salts")
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
