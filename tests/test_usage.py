"""Tests for the CLI, preset panels, and jobs run on empty tables."""

import pyarrow.parquet as pq
import pytest

from tests.awkward import copy_tables
from tests.support import read_parquet_table
from wardsight.__main__ import main
from wardsight.jobs import JOBS
from wardsight.plans import exploration, preparation, study
from wardsight.sources.presets import PRESETS
from wardsight.sources.tables import read_table


def test_cli_runs_job_with_parameters(spark, tiny_dir, tmp_path):
    main(
        [
            "holdout_split",
            "--input",
            tiny_dir,
            "--result",
            f"{tmp_path}/split",
            "--set",
            "test_share=0.25",
        ]
    )
    assert pq.read_table(tmp_path / "split")["split"].to_pylist().count("test") == 25


def test_cli_lists_all_jobs_and_rejects_unknown_parameters(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
    with pytest.raises(SystemExit):
        main(["holdout_split", "--input", "anywhere", "--set", "share=0.5"])
    assert "takes no share; it takes test_share, seed" in capsys.readouterr().err


@pytest.mark.parametrize("name", PRESETS)
def test_missing_panel_falls_back_to_preset(spark, tiny_dir, tmp_path, name):
    preset_rows, supplied_rows = (
        read_table(spark, input_dir, name).collect()
        for input_dir in (str(tmp_path), tiny_dir)
    )
    assert sorted(preset_rows) == sorted(supplied_rows)


def test_missing_data_table_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "labevents")


def test_jobs_handle_empty_tables(spark, tiny_dir, tmp_path):
    empty_tables = {
        name: read_parquet_table(tiny_dir, name)[:0]
        for name in ("microbiologyevents", "cohort_export")
    }
    input_dir = copy_tables(tiny_dir, tmp_path, **empty_tables)
    summary = study.resistance_study(spark, input_dir).first()
    assert (
        summary.matrix_rows,
        summary.sample_rows,
        summary.kept_features,
        summary.accuracy,
    ) == (0, 0, 0, 0.0)
    assert exploration.resistance_rates(spark, input_dir).collect() == [
        ("all", None, None, 0, 0, None)
    ]
    assert exploration.missingness_by_outcome(spark, input_dir).count() == 33
    assert preparation.prepare_training_set_iterative(spark, input_dir).isEmpty()
