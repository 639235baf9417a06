"""Helpers for building column expressions and validating schemas of wide tables.

Expressions repeated over a hundred or so columns are built as SQL strings, so they reach the JVM in a single call.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType


class SchemaError(ValueError):
    """Raised when a required column is missing or has an unsupported type."""


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def string_literal(text: str) -> str:
    """Escape ``text`` as a SQL string literal that round-trips exactly."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def typed_array(expressions: Iterable[str], element_type: str) -> Column:
    """Build an array column from SQL expressions, cast so that it keeps its element type even when empty."""
    return expr(f"CAST(array({', '.join(expressions)}) AS ARRAY<{element_type}>)")


def double_array(columns: Iterable[str]) -> Column:
    """The named numeric columns as one ``array<double>``."""
    return typed_array(map(quote, columns), "DOUBLE")


def string_array(values: Iterable[str]) -> Column:
    """Build a literal ``array<string>`` column."""
    return typed_array(map(string_literal, values), "STRING")


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Apply SQL expressions like ``withColumns``: replace existing columns in place and append new ones."""
    projection = {name: quote(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(
        *(f"{expression} AS {quote(name)}" for name, expression in projection.items())
    )


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by their literal names, ignoring duplicate names."""
    return df.selectExpr(*map(quote, dict.fromkeys(columns)))


def pack_columns(
    df: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each column group with an array column named after it, at the position of the group's first column."""
    array_exprs = {
        columns[0]: f"array({', '.join(map(quote, columns))}) AS {name}"
        for name, columns in column_groups.items()
        if columns
    }
    dropped_columns = {
        column for columns in column_groups.values() for column in columns[1:]
    }
    return df.selectExpr(
        *(
            array_exprs.get(name, quote(name))
            for name in df.columns
            if name not in dropped_columns
        )
    )


def columns_with_suffix(df: DataFrame, suffixes: Sequence[str]) -> list[str]:
    """Return the column names that end in one of ``suffixes``, in schema order."""
    return [name for name in df.columns if name.endswith(tuple(suffixes))]


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return all column names except ``excluded``. Unlike ``DataFrame.drop``, this raises on an unknown name."""
    require_columns(df, excluded)
    return [name for name in df.columns if name not in excluded]


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise ``SchemaError`` listing any of ``columns`` that are missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")


def require_numeric(
    df: DataFrame, columns: Sequence[str], table_name: str = "The table"
) -> None:
    """Raise ``SchemaError`` listing any of ``columns`` that are missing or non-numeric."""
    require_columns(df, columns, table_name)
    types = {field.name: field.dataType for field in df.schema}
    non_numeric = [
        f"{name} ({types[name].simpleString()})"
        for name in columns
        if not isinstance(types[name], NumericType)
    ]
    if non_numeric:
        raise SchemaError(
            f"{table_name} has features that are not numeric: {', '.join(non_numeric)}"
        )
