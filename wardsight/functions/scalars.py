"""Scalar column expressions shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    exp,
    expr,
    isnan,
    lit,
    rint,
    size,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from wardsight.functions.columns import quote


def hours_between(start_col: str, end_col: str) -> Column:
    """Return elapsed hours truncated toward zero, or null if either timestamp is null. No time zone is applied."""
    return expr(f"({quote(end_col)} - {quote(start_col)}) DIV INTERVAL '1' HOUR")


def is_number(value_col: str) -> Column:
    """Return true where a double column is neither null nor NaN."""
    return col(value_col).isNotNull() & ~isnan(value_col)


def is_resistant(interpretation_col: str = "interpretation") -> Column:
    """Return true where the result is exactly ``R``. Susceptible, intermediate, malformed and null values are false."""
    return col(interpretation_col).eqNullSafe("R")


def to_sorted_csv(values: Column) -> Column:
    """Sort a string array by code point and join it with commas. Return null for an empty array."""
    return when(size(values) > 0, array_join(sort_array(values), ", "))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded half-to-even to one decimal place."""
    return rint(try_divide(numerator, denominator) * 100 * 10) / 10


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-margin))


def predicted_class(probability: Column) -> Column:
    """Return 1 if the positive-class probability exceeds 0.5, and 0 if it is 0.5 or less."""
    return (probability > 0.5).cast("int")


def seeded_hash(seed: int, salt: str, *key_cols: str) -> Column:
    """Return a uniform 64-bit pseudorandom value determined only by the seed, the salt and the row's key.

    Unlike ``rand``, it is deterministic across task retries and changes in row order or file layout. Different
    ``salt`` values give independent draws. Distinct values of a single integer key never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *map(quote, key_cols))
