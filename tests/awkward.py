"""Helpers for writing a deliberately corrupted copy of the sample tables. All injected values are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import read_parquet_table
from wardsight.sources.schemas import SCHEMAS

EDGE_CASE_STRINGS = ["", " ", "NaN", "null", "OTHER", "É", "é", "ｚ", "😀"]
EDGE_CASE_STRINGS += ['a "b", c', "back\\slash", "it's ${x}", "two\nlines", " pad "]

_NON_NULLABLE_COLUMNS = {
    "patients": {"subject_id"},
    "admissions": {"hadm_id", "subject_id"},
    "d_labitems": {"itemid"},
    "labevents": {"itemid"},
    "microbiologyevents": {"micro_specimen_id"},
    "prescriptions": set(),
    "cohort_export": {"hadm_id", "subject_id", "had_resistance"},
}
_EVENT_TABLES = ("labevents", "microbiologyevents", "prescriptions")


def write_part_files(table, output_dir, table_name, parts=3, first_part=0):
    """Write a table under ``output_dir`` as multiple Parquet part files."""
    path = output_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    for part in range(parts):
        row_indices = pa.array(range(part, len(table), parts), pa.int64())
        pq.write_table(
            table.take(row_indices), path / f"part-{first_part + part}.parquet"
        )


def copy_tables(source_dir, output_dir, **overrides):
    """Copy all tables into new part files, applying any overrides. A None override leaves the table directory empty."""
    for name in [*SCHEMAS, "training_set"]:
        table = (
            overrides[name]
            if name in overrides
            else read_parquet_table(source_dir, name)
        )
        write_part_files(table, output_dir, name, parts=0 if table is None else 3)
    return str(output_dir)


def write_corrupted_copy(source_dir, output_dir):
    """Copy the tables with shuffled rows, injected nulls, NaNs and edge-case strings, and duplicate events.

    About a third of the events are assigned to a single admission to create key skew.
    """
    rng = random.Random(7)
    skewed_hadm_id = read_parquet_table(source_dir, "admissions")["hadm_id"][3].as_py()
    tables = {}
    for name in [*SCHEMAS, "training_set"]:
        table = read_parquet_table(source_dir, name)
        rows = table.to_pylist()
        nullable_fields = [
            field
            for field in table.schema
            if field.name not in _NON_NULLABLE_COLUMNS.get(name, table.column_names)
        ]
        for row in rows:
            if name in _EVENT_TABLES and rng.random() < 1 / 3:
                row["hadm_id"] = skewed_hadm_id
            for field in nullable_fields:
                if rng.random() < 0.06:
                    edge_values = {
                        pa.string(): EDGE_CASE_STRINGS,
                        pa.float64(): [float("nan"), 0.0, -1e-5],
                    }.get(field.type, [])
                    row[field.name] = rng.choice([None, *edge_values])
        if name in _EVENT_TABLES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        tables[name] = pa.Table.from_pylist(rows, table.schema)
    return copy_tables(source_dir, output_dir, **tables)
