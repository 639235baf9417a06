"""Exact-size samples, splits and folds that are reproducible across row orders, file layouts and task retries.

Each row gets a seeded hash of its key. Sampling n rows finds the n-th smallest hash and uses it as a filter
threshold, so the table itself is neither sorted nor shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from wardsight.functions.scalars import seeded_hash
from wardsight.operators.classes import collect_class_counts
from wardsight.operators.joins import lookup_join
from wardsight.operators.quantiles import OrderStatistics
from wardsight.operators.ranking import row_index, with_shuffled_index
from wardsight.runtime import SMALL_TABLE_ROWS, create_literal_df

SEED = 42
ROWS_PER_CLASS = 20_000
TEST_SHARE = 0.3


def held_out(df: DataFrame, key: str, share: float, seed: int, salt: str) -> Column:
    """Return a predicate that selects exactly ``share`` of the rows of ``df``, rounded up."""
    if not 0 <= share <= 1:
        raise ValueError(f"The held-out share must lie between 0 and 1, not {share}")
    if share == 0:
        return lit(False)
    key_hash = seeded_hash(seed, salt, key)
    order_stats = _build_sampling_order_statistics(df, key_hash, lit(0))
    if not order_stats.sizes:
        return lit(False)
    # Use exact arithmetic: in floating point, 7% of 100 rows is slightly more than 7 and would round up to 8.
    size = math.ceil(Fraction(str(share)) * order_stats.sizes[0])
    return key_hash <= order_stats.at({0: [size]})[0][0]


def holdout_split(
    df: DataFrame, key: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: ``test`` for exactly ``test_share`` of the rows, rounded up, and ``train`` otherwise."""
    return df.withColumn(
        "split",
        when(held_out(df, key, test_share, seed, "test"), "test").otherwise("train"),
    )


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, seed: int = SEED
) -> DataFrame:
    """Sample ``max_rows`` rows uniformly without replacement, or return ``df`` if it is within that limit."""
    if max_rows < 1:
        raise ValueError(f"At least one row must be drawn, not {max_rows}")
    key_hash = seeded_hash(seed, "bounded", key)
    order_stats = _build_sampling_order_statistics(df, key_hash, lit(0))
    return (
        df.filter(key_hash <= order_stats.at({0: [max_rows]})[0][0])
        if order_stats.sizes.get(0, 0) > max_rows
        else df
    )


def balanced_sample(
    df: DataFrame,
    key: str,
    label: str,
    rows_per_class: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Sample classes 0 and 1 equally without replacement, and add a ``row_index`` that orders class 0 first.

    ``rows_per_class`` defaults to ``ROWS_PER_CLASS``, capped at the size of the minority class. An explicit
    value that exceeds the size of either class raises ``ValueError``.
    """
    key_hash = seeded_hash(seed, "balance", key)
    order_stats = _build_sampling_order_statistics(
        df.filter(col(label).isin(0, 1)), key_hash, col(label)
    )
    minority_count = min(
        order_stats.sizes.get(class_value, 0) for class_value in (0, 1)
    )
    size = (
        min(ROWS_PER_CLASS, minority_count)
        if rows_per_class is None
        else rows_per_class
    )
    if not 0 <= size <= minority_count:
        raise ValueError(
            f"Cannot draw {size:,} rows per class: the smaller class of {label} has {minority_count:,}"
        )
    is_sampled = lit(False)
    if size:
        for class_value, (threshold,) in order_stats.at({0: [size], 1: [size]}).items():
            is_sampled |= (col(label) == class_value) & (key_hash <= threshold)
    indexed_df = with_shuffled_index(
        df.filter(is_sampled), key, label, seed, "row_index"
    )
    return indexed_df.withColumn(
        "row_index", col("row_index") + col(label).cast("bigint") * size
    )


def sample_with_replacement(
    df: DataFrame,
    key: str,
    label: str,
    draws: int,
    classes: Sequence[int] = (0, 1),
    seed: int = SEED,
) -> DataFrame:
    """Sample ``draws`` rows uniformly with replacement from each of the ``classes`` present in ``df``.

    Returns all input columns plus a 1-based ``draw`` number. Only the keys are ranked, not the full rows.
    """
    if draws < 1:
        raise ValueError(f"At least one draw is needed, not {draws}")
    candidates = df.filter(col(label).isin(*classes)).select(key, label)
    class_counts = collect_class_counts(candidates, label)
    sample_indices = (
        create_literal_df(
            df.sparkSession, class_counts.items(), f"{label} int, _size bigint"
        )
        .withColumn("draw", explode(sequence(lit(1), lit(draws))))
        .select(
            "draw",
            label,
            pmod(seeded_hash(seed, "draw", label, "draw"), col("_size")).alias(
                "_place"
            ),
        )
    )

    def maybe_broadcast(draws_df: DataFrame) -> DataFrame:
        return (
            broadcast(draws_df)
            if draws * len(class_counts) <= SMALL_TABLE_ROWS
            else draws_df
        )

    sampled_keys = with_shuffled_index(candidates, key, label, seed, "_place").join(
        maybe_broadcast(sample_indices), [label, "_place"]
    )
    return df.join(maybe_broadcast(sampled_keys.select(key, "draw")), key)


def assign_group_folds(
    df: DataFrame, group: str, folds: int = 5, weight: str | None = None
) -> DataFrame:
    """Return one row per non-null ``group`` with its ``row_count`` and 0-based cross-validation ``fold``.

    Groups are assigned round-robin in descending size order, so fold sizes differ by at most the size of the
    largest group. ``weight`` optionally names a column of integer frequency weights.
    """
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}")
    group_sizes = (
        df.filter(col(group).isNotNull())
        .groupBy(group)
        .agg(F.sum(weight or lit(1)).alias("row_count"))
    )
    ranked_df = row_index(group_sizes, [desc("row_count"), asc(group)], "fold")
    return ranked_df.select(
        group, "row_count", (col("fold") % folds).cast("int").alias("fold")
    )


def with_folds(df: DataFrame, assignment: DataFrame, group: str) -> DataFrame:
    """Add each row's ``fold`` by left-joining the output of ``assign_group_folds`` on ``group``."""
    return lookup_join(df, assignment.select(group, "fold"), [group], "left")


def _build_sampling_order_statistics(
    df: DataFrame, key_hash: Column, stratum: Column
) -> OrderStatistics:
    return OrderStatistics(
        df.select(
            stratum.alias("series"), key_hash.alias("value"), lit(1).alias("weight")
        )
    )
