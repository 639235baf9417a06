"""A many-to-one join that handles data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from wardsight.runtime import SMALL_TABLE_ROWS, create_literal_df

ROWS_PER_SHARD = 250_000
MAX_HOT_KEYS = 10_000


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Inner or left join ``facts_df`` to ``lookup_df`` on ``join_keys``.

    A lookup table known to be small is broadcast. Otherwise each hot key is salted into shards of about
    ``rows_per_shard`` fact rows, and its lookup row is replicated once per shard. Adaptive query execution cannot
    handle the skew when the lookup comes directly from an aggregation. Keys outside the top ``MAX_HOT_KEYS`` each
    account for a negligible share of the rows and are not salted.
    """
    join_keys = list(join_keys)
    if lookup_rows is not None and lookup_rows <= SMALL_TABLE_ROWS:
        return facts_df.join(broadcast(lookup_df), join_keys, how)

    shard_counts_df = facts_df.groupBy(*join_keys).agg(
        ceil(count("*") / rows_per_shard).cast("int").alias("_shards")
    )
    hot_key_rows = (
        shard_counts_df.filter("_shards > 1")
        .orderBy(desc("_shards"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    if not hot_key_rows:
        return facts_df.join(lookup_df, join_keys, how)

    hot_key_columns = [f"_hot_{index}" for index in range(len(join_keys))]
    hot_keys_df = broadcast(
        create_literal_df(
            facts_df.sparkSession, hot_key_rows, shard_counts_df.schema
        ).toDF(*hot_key_columns, "_shards")
    )
    # Null keys never match, but a left join keeps their rows, so they are salted like any other hot key.
    is_hot_key = [
        col(key).eqNullSafe(col(name)) for key, name in zip(join_keys, hot_key_columns)
    ]
    num_shards = coalesce("_shards", lit(1))
    # Salting by input partition ID also spreads duplicate rows, and is deterministic across task retries.
    salted_facts_df = (
        facts_df.withColumn("_shard", spark_partition_id())
        .join(hot_keys_df, is_hot_key, "left")
        .withColumn("_shard", col("_shard") % num_shards)
        .drop(*hot_key_columns, "_shards")
    )
    replicated_lookup_df = (
        lookup_df.join(hot_keys_df, is_hot_key, "left")
        .withColumn("_shard", explode(sequence(lit(0), num_shards - 1)))
        .drop(*hot_key_columns, "_shards")
    )
    return salted_facts_df.join(replicated_lookup_df, [*join_keys, "_shard"], how).drop(
        "_shard"
    )
