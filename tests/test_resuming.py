"""Streams, the matrix refresh and the study return the same result regardless of batching, failures and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from tests.awkward import copy_tables, write_part_files
from tests.support import (
    assert_matches_sql,
    run_sql,
    read_csv_folder,
    read_parquet_table,
)
from wardsight.functions.columns import SchemaError
from wardsight.operators.cohort import pack_labs
from wardsight.plans.extraction_sql import (
    ADMISSION_MATRIX_REFRESH_SQL,
    ADMISSION_MATRIX_SQL,
)
from wardsight.plans.refresh import MatrixStore, admission_matrix_refresh
from wardsight.plans.study import STAGES, Study, resistance_study
from wardsight.runtime import create_literal_df
from wardsight.sources.folders import StoragePath
from wardsight.sources.resumable import KeyedTable, StepLog
from wardsight.sources.tables import Tables
from wardsight.streaming import jobs, jobs_sql


class Stopped(Exception):
    """Simulates the job being killed."""


def inject_upsert_failure(monkeypatch, fail_on_call, *, after_writing):
    original_upsert, calls = KeyedTable.upsert, []

    def failing_upsert(table, name, changes):
        calls.append(name)
        if len(calls) != fail_on_call or after_writing:
            original_upsert(table, name, changes)
        if len(calls) == fail_on_call:
            raise Stopped

    monkeypatch.setattr(KeyedTable, "upsert", failing_upsert)


def test_step_log_ignores_failed_steps_and_skips_completed_steps(spark, tmp_path):
    def write_then_fail(step_dir):
        spark.range(5).write.parquet(step_dir)
        raise Stopped

    log = StepLog(spark, str(tmp_path))
    with pytest.raises(Stopped):
        log.run("load.v1", write_then_fail)
    assert log.finished() == {}
    step_dir = log.run("load.v1", spark.range(2).write.parquet)
    assert log.run("load.v1", write_then_fail) == step_dir
    assert spark.read.parquet(step_dir).count() == 2


def test_upserts_are_idempotent_across_compaction(spark, tmp_path):
    def make_df(*pairs):
        return create_literal_df(spark, pairs, "key string, value int")

    table = KeyedTable(spark, str(tmp_path), make_df().schema, ["key"], compact_after=2)
    assert table.read().collect() == []
    table.upsert("first", make_df(("a", 1), ("b", 1), (None, 1)))
    table.upsert("second", make_df(("b", 2), (None, 2)))
    table.upsert("third", make_df(("c", 3)))
    table.upsert("fourth", make_df(("c", 4)))
    table.upsert("first", make_df(("a", 9)))
    assert dict(table.read().collect()) == {"a": 1, "b": 2, None: 2, "c": 4}
    assert table.applied() == ["first", "second", "third", "fourth"]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert [Path(folder).stem for folder in table.superseded()] == [
        "first",
        "second",
        "third",
    ]


def test_commit_markers_are_listed_only_on_table_open(spark, tmp_path, monkeypatch):
    table = KeyedTable(
        spark, str(tmp_path), spark.range(1).schema, ["id"], compact_after=1
    )
    monkeypatch.delattr(StoragePath, "names")
    for size in (1, 2):
        table.upsert(f"batch-{size}", spark.range(size))
    assert table.holds("batch-1") and table.read().count() == 2


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (jobs.stream_lab_features, "labevents", jobs_sql.STREAM_LAB_FEATURES_SQL),
        (
            jobs.stream_resistance_target,
            "microbiologyevents",
            jobs_sql.STREAM_RESISTANCE_TARGET_SQL,
        ),
        (
            jobs.stream_resistance_rates,
            "microbiologyevents",
            jobs_sql.STREAM_RESISTANCE_RATES_SQL,
        ),
        (
            jobs.stream_antibiotic_exposure,
            "prescriptions",
            jobs_sql.STREAM_ANTIBIOTIC_EXPOSURE_SQL,
        ),
        (jobs.stream_case_scoring, "training_set", jobs_sql.STREAM_CASE_SCORING_SQL),
    ],
    ids=["labs", "target", "rates", "exposure", "scores"],
)
def test_stream_starts_on_empty_directory_and_ingests_new_files(
    spark, awkward_dir, tmp_path, job, table, sql
):
    events = read_parquet_table(awkward_dir, table)
    input_dir = copy_tables(awkward_dir, tmp_path / "in", **{table: None})
    assert job(spark, input_dir, f"{tmp_path}/out").isEmpty()
    write_part_files(events[: len(events) // 2], tmp_path / "in", table)
    job(spark, input_dir, f"{tmp_path}/out")
    write_part_files(
        events[len(events) // 2 :], tmp_path / "in", table, parts=2, first_part=10
    )
    job(spark, input_dir, f"{tmp_path}/out", files_per_batch=1)
    assert_matches_sql(job(spark, input_dir, f"{tmp_path}/out"), awkward_dir, sql)


def test_stream_rejects_files_missing_a_schema_column(spark, tiny_dir, tmp_path):
    write_part_files(
        read_parquet_table(tiny_dir, "prescriptions").drop_columns("stoptime"),
        tmp_path / "a folder",
        "prescriptions",
    )
    with pytest.raises(SchemaError, match="stoptime"):
        jobs.stream_antibiotic_exposure(spark, f"{tmp_path}/a folder")


def test_stream_reads_partitioned_table(spark, tiny_dir, tmp_path):
    cultures_df = Tables(spark, tiny_dir)["microbiologyevents"].selectExpr(
        "*", "year(storetime) AS delivery"
    )
    cultures_df.write.partitionBy("delivery").parquet(
        f"{tmp_path}/microbiologyevents.parquet"
    )
    streamed_df = jobs.stream_resistance_target(spark, str(tmp_path), files_per_batch=3)
    assert_matches_sql(streamed_df, tiny_dir, jobs_sql.STREAM_RESISTANCE_TARGET_SQL)


def test_polling_stream_runs_until_stopped(spark, tiny_dir, tmp_path):
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_case_scoring,
            spark,
            tiny_dir,
            str(tmp_path),
            poll_every="1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.processAllAvailable()
        still_running = not future.done()
        query.stop()
        assert still_running and future.result().count() == 100


@pytest.mark.parametrize("after_writing", [False, True])
def test_stream_counts_rows_exactly_once_after_mid_batch_failure(
    spark, awkward_dir, tmp_path, monkeypatch, after_writing
):
    inject_upsert_failure(monkeypatch, 2, after_writing=after_writing)
    with pytest.raises(Exception, match="Stopped"):
        jobs.stream_antibiotic_exposure(
            spark, awkward_dir, str(tmp_path), files_per_batch=1
        )
    resumed_df = jobs.stream_antibiotic_exposure(
        spark, awkward_dir, str(tmp_path), files_per_batch=1
    )
    assert_matches_sql(resumed_df, awkward_dir, jobs_sql.STREAM_ANTIBIOTIC_EXPOSURE_SQL)


def test_refresh_resumes_after_mid_delivery_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    inject_upsert_failure(monkeypatch, 3, after_writing=False)
    with pytest.raises(Stopped):
        admission_matrix_refresh(spark, awkward_dir, str(tmp_path))
    resumed_df = admission_matrix_refresh(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed_df, awkward_dir, ADMISSION_MATRIX_REFRESH_SQL)


def test_refresh_ingests_rest_of_partial_year_and_new_null_timestamp_rows(
    spark, awkward_dir, tmp_path
):
    def read_initial_rows(name):
        table = read_parquet_table(awkward_dir, name)
        store_times = table["storetime"].to_pylist()
        return table.filter(
            [
                ts < datetime(2024, 7, 1) if ts else i % 2 == 0
                for i, ts in enumerate(store_times)
            ]
        )

    events = {
        name: read_initial_rows(name) for name in ("labevents", "microbiologyevents")
    }
    initial_dir = copy_tables(awkward_dir, tmp_path / "in", **events)
    for input_dir in (initial_dir, awkward_dir):
        refreshed_df = admission_matrix_refresh(spark, input_dir, f"{tmp_path}/out")
        assert_matches_sql(refreshed_df, input_dir, ADMISSION_MATRIX_REFRESH_SQL)
    files_before = set(tmp_path.glob("out/**/*"))
    admission_matrix_refresh(spark, awkward_dir, f"{tmp_path}/out")
    assert set(tmp_path.glob("out/**/*")) == files_before


def test_matrix_store_merges_labs_and_cultures_across_deliveries(
    spark, tiny_dir, tmp_path
):
    tables = Tables(spark, tiny_dir)
    labs_df = tables["labevents"]
    cultures_df = tables["microbiologyevents"]
    store = MatrixStore(spark, str(tmp_path), tables)
    store.apply(3, labs_df.filter("hash(charttime) > 0"), cultures_df.limit(0))
    assert store.read().isEmpty()
    store.apply(1, labs_df.filter("hash(charttime) <= 0"), cultures_df)
    assert store.applied() == [1, 3]
    assert_matches_sql(
        pack_labs(store.read().drop("last_delivery")), tiny_dir, ADMISSION_MATRIX_SQL
    )
    assert not store.read().filter("last_delivery = 3").isEmpty()


def test_study_applies_settings_and_rejects_changes_on_resume(
    spark, tiny_dir, awkward_dir, tmp_path
):
    settings = {
        "model_name": ["majority_baseline", "decision_tree"],
        "rows_per_class": 15,
        "imputer": "iterative",
    }
    assert (
        resistance_study(spark, tiny_dir, str(tmp_path), **settings).first().sample_rows
        == 30
    )
    select_metrics, train_metrics = (
        read_csv_folder(next(tmp_path.glob(f"{stage}.*")) / "metrics")
        for stage in ("select", "train")
    )
    ranked_models = select_metrics.sort_values(
        ["accuracy", "model_name"], ascending=[False, True]
    ).model_name
    assert (len(select_metrics), train_metrics.model_name.item()) == (
        2,
        ranked_models.iloc[0],
    )
    with pytest.raises(ValueError, match="started with rows_per_class=15"):
        resistance_study(
            spark, tiny_dir, str(tmp_path), **settings | {"rows_per_class": 10}
        )
    with pytest.raises(ValueError, match="started with input="):
        resistance_study(spark, awkward_dir, str(tmp_path), **settings)


def test_study_resumed_after_each_stage_matches_uninterrupted_run(
    spark, data_dir, tmp_path
):
    baseline = resistance_study(spark, data_dir).first()
    labels = run_sql(data_dir, ADMISSION_MATRIX_SQL)["had_resistance"].to_pylist()
    assert baseline[:2] == (len(labels), sum(labels))
    assert baseline.sample_rows == 2 * min(labels.count(0), labels.count(1))
    assert baseline.test_rows == -(-baseline.sample_rows * 3 // 10)
    assert (
        0
        < baseline.kept_features
        < baseline.offered_features
        == 2 + 2 * (66 - baseline.empty_columns)
    )
    assert baseline.accuracy >= 0.60

    Study(spark, Tables(spark, data_dir), str(tmp_path)).run(until="extract")
    vocabulary_only = {"concept_members": Tables(spark, data_dir)["concept_members"]}
    for stage in STAGES:
        study = Study(spark, vocabulary_only, str(tmp_path))
        study.run(until=stage)
    assert study.summary().first() == baseline
    assert len(list(tmp_path.glob("*.*"))) == len(STAGES)
    for name in ("feature_explanations", "concept_explanations"):
        assert set(
            read_csv_folder(f"{study.log.finished()['explain']}/{name}").draw
        ) == {1, 2, 3, 4}
