"""Test CSV round trips and the validation of indexed feature and target files."""

import pytest

from tests.awkward import EDGE_CASE_STRINGS
from wardsight.functions.columns import SchemaError
from wardsight.plans.preparation import ingest_export
from wardsight.runtime import create_literal_df
from wardsight.sources.csv_files import read_csv, read_training_files, write_csv
from wardsight.sources.tables import read_table


def write_text_file(folder, name, content):
    (folder / name).write_bytes(content.encode())
    return str(folder / name)


def test_edge_case_values_round_trip(spark, tmp_path):
    # Synthetic strings that CSV readers often corrupt.
    texts = [*EDGE_CASE_STRINGS, "a\r\nb", "a\rb", "\r", "\n", '"', '""', '",']
    texts += ["\\", '\\"', "#x", "\t", "text", "\x00", "x" * 50_000]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, float("nan"), None]
    rows = [(text, 2**63 - 1 - i, numbers[i % 5], text) for i, text in enumerate(texts)]
    schema = {"text": "string", "id": "bigint", "number": "double", "last": "string"}
    df = create_literal_df(
        spark, rows, "text string, id bigint, number double, last string"
    )
    expected = {
        (text or None, key, value if value == value else None, text or None)
        for text, key, value, _ in rows
    }
    for num_files in (1, 40):
        write_csv(df.repartition(num_files), f"{tmp_path}/{num_files}")
        assert (
            set(read_csv(spark, f"{tmp_path}/{num_files}", schema).collect())
            == expected
        )


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_columns_are_resolved_by_header_name(spark, tmp_path, newline):
    path = write_text_file(
        tmp_path, "a.csv", newline.join(["b,extra,a", '"x,""y""",?,1', ",?,", ""])
    )
    assert read_csv(spark, path, {"a": "int", "b": "string"}).collect() == [
        (1, 'x,"y"'),
        (None, None),
    ]
    assert read_csv(spark, path).dtypes == [
        ("b", "string"),
        ("extra", "string"),
        ("a", "int"),
    ]
    with pytest.raises(SchemaError, match="lacks required columns: c"):
        read_csv(spark, path, {"a": "int", "c": "int"})


def test_ingest_export_preserves_positions_of_missing_labs(spark, tiny_dir, tmp_path):
    export_df = read_table(spark, tiny_dir, "cohort_export")
    write_csv(export_df, f"{tmp_path}/export")
    ingested_df = ingest_export(spark, f"{tmp_path}/export")
    assert dict(ingested_df.dtypes)["lab_first"] == "array<double>"
    assert (
        ingested_df.filter("size(lab_first) = 33 AND size(lab_max) = 33").count()
        == export_df.count()
    )


@pytest.mark.parametrize(
    ("multiline", "value"), [(True, "two\nlines"), (False, "one line")]
)
def test_one_large_file_yields_many_partitions(spark, tmp_path, multiline, value):
    path = write_text_file(
        tmp_path, "large.csv", "text,padding\n" + f'"{value}",{"x" * 1_000}\n' * 15_000
    )
    df = read_csv(spark, path, {"text": "string"}, multiline=multiline)
    counts = (
        df.selectExpr("text", "spark_partition_id() AS part")
        .groupBy("text", "part")
        .count()
        .collect()
    )
    assert (
        len(counts) >= 4
        and {row.text for row in counts} == {value}
        and sum(row[2] for row in counts) == 15_000
    )


def test_existing_files_are_never_overwritten(spark, tmp_path):
    write_text_file(tmp_path, "keep.txt", "kept")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "kept"


def test_training_files_join_on_unnamed_index_not_row_position(spark, tmp_path):
    features_path = write_text_file(tmp_path, "x.csv", ",age\n0,50\n1,70.5\n")
    target_path = write_text_file(tmp_path, "y.csv", ",had_resistance\n1,1\n0,0\n")
    assert sorted(read_training_files(spark, features_path, target_path).collect()) == [
        (0, 50.0, 0),
        (1, 70.5, 1),
    ]
    with pytest.raises(SchemaError, match="wbc_max"):
        read_training_files(
            spark, features_path, target_path, required=["age", "wbc_max"]
        )


@pytest.mark.parametrize(
    ("features", "target", "complaint"),
    [
        ("0,1\n0,2", "0,1", "Row index 0 has 2 feature rows"),
        ("0,1\n1,2", "0,1", "Row index 1 has 1 feature rows and 0 target rows"),
        ("0,1", "0,1\n2,0", "Row index 2 has 0 feature rows"),
        ("0,old", "0,1", "MALFORMED_RECORD|FAILED_READ_FILE"),
    ],
)
def test_invalid_training_files_are_rejected(
    spark, tmp_path, features, target, complaint
):
    features_path = write_text_file(tmp_path, "x.csv", f"i,age\n{features}\n")
    target_path = write_text_file(tmp_path, "y.csv", f"i,had_resistance\n{target}\n")
    with pytest.raises(Exception, match=complaint):
        read_training_files(spark, features_path, target_path)
