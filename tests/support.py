"""Helpers for reading job outputs and comparing results with DuckDB and NumPy references."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from wardsight.models.scorers import Scorer


class BlackBoxScorer(Scorer):
    """Wrapper that hides the model type to disable model-specific optimisations."""

    def __init__(self, model):
        self.model, self.features = model, model.features

    def with_probability(self, df):
        return self.model.with_probability(df)


def read_parquet_table(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet")


def read_csv_folder(folder):
    """Read all CSV files in a folder into one pandas DataFrame, in filename order."""
    files = sorted(Path(folder).glob("*.csv"))
    return pd.concat(
        [pd.read_csv(file, float_precision="round_trip") for file in files],
        ignore_index=True,
    )


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result, folder, sql):
    """Assert that the schema and rows match the DuckDB query, ignoring row order and comparing doubles to nine digits."""
    actual = result.toArrow()
    expected = run_sql(folder, sql)
    assert [(field.name, _arrow_type_name(field.type)) for field in actual.schema] == [
        (field.name, _arrow_type_name(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _to_sorted_frame(actual), _to_sorted_frame(expected), rtol=1e-9, atol=1e-12
    )


def rule_probabilities(rules, frame):
    """Compute reference probabilities for a pandas DataFrame by evaluating each rule condition in turn."""
    margin = np.zeros(len(frame))
    for conditions, weight in rules:
        mask = np.ones(len(frame), dtype=bool)
        for feature, lower, upper in conditions:
            values = frame[feature].to_numpy()
            mask &= (values > (-np.inf if lower is None else lower)) & (
                values <= (np.inf if upper is None else upper)
            )
        margin += weight * mask
    return 1 / (1 + np.exp(-margin))


def pairwise_auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def _arrow_type_name(arrow_type):
    return (
        f"list<{arrow_type.value_type}>"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def _to_sorted_frame(table):
    """Flatten an Arrow table into a sorted pandas DataFrame with one column per scalar or list position.

    Integers stay exact, and NaN stays distinct from null.
    """
    exact_cols, float_cols = {}, {}
    for name, column in zip(table.column_names, table.columns):
        values = column.to_pylist()
        is_list = pa.types.is_list(column.type)
        is_double = pa.types.is_floating(
            column.type.value_type if is_list else column.type
        )
        for position, cells in enumerate(
            zip(*values, strict=True) if is_list else [values]
        ):
            if is_double:
                float_cols[name, position] = np.array(
                    [np.inf if cell != cell else cell for cell in cells], dtype=float
                )
            else:
                exact_cols[name, position] = [repr(cell) for cell in cells]
    frame = pd.DataFrame(exact_cols | float_cols)
    return frame.loc[frame.round(6).sort_values(list(frame.columns)).index].reset_index(
        drop=True
    )
