"""Ordinal and one-hot encoding of categorical columns.

A column's levels are its distinct values, excluding null and the empty string, sorted by code point. Levels
are sensitive to case, accents and whitespace.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, when

from wardsight.functions.columns import (
    quote,
    require_columns,
    string_literal,
    with_expressions,
)
from wardsight.operators.joins import lookup_join
from wardsight.operators.ranking import row_index
from wardsight.runtime import (
    SMALL_TABLE_ROWS,
    checkpoint_df,
    collect_small,
    create_literal_df,
)

MAX_DUMMY_COLUMNS = 2_000


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``attribute`` (the column name) and ``category`` (its level, or null) rows."""
    require_columns(df, columns)
    unpivoted_df = df.unpivot(
        list(id_columns), [quote(name) for name in columns], "attribute", "category"
    )
    return unpivoted_df.withColumn("category", nullif("category", lit("")))


class CategoryEncoder:
    """Categorical encoder that is fitted on one DataFrame and can be applied to any other.

    Up to ``max_local_levels`` levels are indexed on the driver and broadcast. Larger mappings stay distributed.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        max_local_levels: int = SMALL_TABLE_ROWS,
    ):
        self.columns = list(columns)
        levels_df = (
            unpivot_categories(df, columns).filter("category IS NOT NULL").distinct()
        )
        local_levels = levels_df.limit(max_local_levels + 1).collect()
        self._known_size = (
            len(local_levels) if len(local_levels) <= max_local_levels else None
        )
        if self._known_size is None:
            indexed_df = row_index(levels_df, ["attribute", "category"], "place")
            offsets_df = indexed_df.groupBy("attribute").agg(
                F.min("place").alias("start")
            )
            joined_df = lookup_join(
                indexed_df, offsets_df, ["attribute"], lookup_rows=len(columns)
            )
            self.codes = checkpoint_df(
                joined_df.selectExpr(
                    "attribute", "category", "CAST(place - start AS INT) AS code"
                )
            )
        else:
            rows = [
                (column, level, code)
                for column in columns
                for code, level in enumerate(
                    sorted(
                        row.category for row in local_levels if row.attribute == column
                    )
                )
            ]
            self.codes = create_literal_df(
                df.sparkSession, rows, "attribute string, category string, code int"
            )

    def with_codes(self, df: DataFrame, missing_code: int | None = None) -> DataFrame:
        """Add ``<column>_code``: the zero-based level index, or ``missing_code`` for missing or unseen values."""
        for column in self.columns:
            codes_df = self.codes.filter(col("attribute") == column).select(
                col("category").alias(column), col("code").alias(f"{column}_code")
            )
            df = lookup_join(
                df, codes_df, [column], "left", lookup_rows=self._known_size
            )
        return (
            df
            if missing_code is None
            else df.fillna(missing_code, [f"{column}_code" for column in self.columns])
        )

    def dummy_rows(self, df: DataFrame, key: str) -> DataFrame:
        """One-hot encode in long format: a 0/1 ``flag`` per ``key`` and ``dummy_name``, dropping each first level."""
        unpivoted_df = unpivot_categories(df, self.columns, [key])
        joined_df = lookup_join(
            unpivoted_df, self._dummies(), ["attribute"], lookup_rows=self._known_size
        )
        return joined_df.selectExpr(
            key, "dummy_name", "CAST(category <=> level AS INT) AS flag"
        )

    def with_dummies(self, df: DataFrame) -> DataFrame:
        """Replace each column with 0/1 ``<column>_<level>`` dummy columns, dropping the first level.

        Spark column names are case-insensitive, so name collisions are resolved by appending underscores.
        """
        used_names = {name.lower() for name in df.columns}
        dummy_exprs = {}
        dummies = collect_small(
            self._dummies(),
            "dummy columns; group the rare levels first",
            MAX_DUMMY_COLUMNS,
        )
        for column, level, name in sorted(
            dummies, key=lambda row: (self.columns.index(row.attribute), row.level)
        ):
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            dummy_exprs[name] = (
                f"CAST({quote(column)} <=> {string_literal(level)} AS INT)"
            )
        return with_expressions(df, dummy_exprs).drop(*self.columns)

    def _dummies(self) -> DataFrame:
        dummy_levels_df = self.codes.filter("code > 0")
        return dummy_levels_df.selectExpr(
            "attribute",
            "category AS level",
            "attribute || '_' || category AS dummy_name",
        )


def group_rare_levels(
    df: DataFrame, column: str, min_share: float = 0.01, other_label: str = "OTHER"
) -> DataFrame:
    """Add ``level_rows`` and ``<column>_group``, mapping levels below ``min_share`` of all rows to ``other_label``."""
    level_counts_df = checkpoint_df(
        df.groupBy(column).agg(count("*").alias("level_rows"))
    )
    level_count, row_count = level_counts_df.agg(
        count("*"), coalesce(F.sum("level_rows"), lit(0))
    ).first()
    min_rows = math.ceil(Fraction(str(min_share)) * row_count)
    group_expr = when(col("level_rows") >= min_rows, col(column)).otherwise(other_label)
    groups_df = level_counts_df.filter(col(column) != "").withColumn(
        f"{column}_group", group_expr
    )
    return lookup_join(df, groups_df, [column], "left", lookup_rows=level_count)
