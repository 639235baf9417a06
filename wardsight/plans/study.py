"""End-to-end study pipeline from raw tables to explanations, in five stages that each persist their output."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from wardsight.clinical import DISCHARGE_FEATURES, LABEL
from wardsight.models.catalog import MAIN_MODEL, require_known_models
from wardsight.models.store import load_model, save_model
from wardsight.operators import probes
from wardsight.operators.cohort import SourceTables, build_admission_matrix
from wardsight.operators.importance import summarise_top_features
from wardsight.operators.metrics import OUTCOMES
from wardsight.plans.case_studies import (
    CASE_STUDY_SAMPLES,
    explain_by_concepts,
    explain_by_features,
)
from wardsight.plans.experiment import Experiment, select_best_model, write_evaluation
from wardsight.plans.preparation import BalancedCohort, validate_imputer_name
from wardsight.runtime import run_concurrently, resolve_output_dir, create_literal_df
from wardsight.sources.csv_files import (
    read_csv,
    read_training_files,
    write_csvs,
    write_reports,
)
from wardsight.sources.folders import StoragePath
from wardsight.sources.resumable import StepLog
from wardsight.sources.schemas import schema_to_ddl
from wardsight.sources.tables import Tables

STAGES = ("extract", "prepare", "select", "train", "explain")

_SUMMARY_SCHEMA = {
    "matrix_rows": "bigint",
    "resistant_rows": "bigint",
    "empty_columns": "int",
    "sample_rows": "bigint",
    "test_rows": "bigint",
    "offered_features": "int",
    "kept_features": "int",
    "accuracy": "double",
    "f1_score": "double",
}
_RAW_TABLES = (
    "patients",
    "admissions",
    "labevents",
    "d_labitems",
    "microbiologyevents",
)
_OUTCOMES_SCHEMA = dict.fromkeys(OUTCOMES, "bigint")
_METRICS_SCHEMA = {**_OUTCOMES_SCHEMA, "accuracy": "double", "f1_score": "double"}


class Study:
    """A resumable study pipeline. Stages share data only through persisted output, so an interrupted run can resume.

    The output directory stores the initial settings and ``source``, any JSON-serialisable description of the input.
    Resuming with different values raises an error, since the completed stages would not reflect them.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: SourceTables,
        folder: str,
        model_name: str | Sequence[str] = MAIN_MODEL,
        drop: Sequence[str] = DISCHARGE_FEATURES,
        rows_per_class: int | None = None,
        imputer: str = "median",
        source: object = None,
    ):
        self._candidates = (
            [model_name] if isinstance(model_name, str) else sorted(model_name)
        )
        require_known_models(self._candidates)
        validate_imputer_name(imputer)
        self._spark = spark
        self._tables = tables
        self._drop = drop
        self._rows_per_class = rows_per_class
        self._imputer = imputer
        settings = {
            "model_name": self._candidates,
            "drop": sorted(drop),
            "rows_per_class": rows_per_class,
        }
        _validate_settings_unchanged(
            spark,
            f"{folder}/settings",
            {**settings, "imputer": imputer, "input": source},
        )
        self.log = StepLog(spark, folder)

    def run(self, until: str = STAGES[-1]) -> None:
        """Run the stages up to and including ``until``, skipping any that have already completed."""
        stage_fns = (
            self._extract,
            self._prepare,
            self._select,
            self._train,
            self._explain,
        )
        for stage, stage_fn in zip(STAGES[: STAGES.index(until) + 1], stage_fns):
            self.log.run(stage, stage_fn)

    def summary(self) -> DataFrame:
        """Return a one-row summary of a completed study, built from its stage reports."""
        class_counts, empty_column_count, sample_row_count, importance_rows, metrics = (
            run_concurrently(
                self._spark,
                lambda: dict(
                    self._report(
                        "prepare", "class_counts", {LABEL: "int", "row_count": "bigint"}
                    ).collect()
                ),
                lambda: self._report(
                    "prepare", "empty_columns", {"column_name": "string"}
                ).count(),
                lambda: self._report("prepare", "target", {LABEL: "int"}).count(),
                lambda: self._importance.collect(),
                lambda: self._report("train", "metrics", _METRICS_SCHEMA).first(),
            )
        )
        stats = {
            "matrix_rows": sum(class_counts.values()),
            "resistant_rows": class_counts.get(1, 0),
            "empty_columns": empty_column_count,
            "sample_rows": sample_row_count,
            "test_rows": sum(metrics[name] for name in OUTCOMES),
            "offered_features": len(importance_rows),
            "kept_features": sum(row.kept for row in importance_rows),
            "accuracy": metrics.accuracy,
            "f1_score": metrics.f1_score,
        }
        return create_literal_df(
            self._spark,
            [[stats[name] for name in _SUMMARY_SCHEMA]],
            schema_to_ddl(_SUMMARY_SCHEMA),
        )

    def _extract(self, folder: str) -> None:
        build_admission_matrix(self._tables).write.parquet(
            f"{folder}/admission_matrix.parquet"
        )

    def _prepare(self, folder: str) -> None:
        matrix_df = self._spark.read.parquet(
            self._saved("extract", "admission_matrix.parquet")
        )
        BalancedCohort.draw(matrix_df, self._rows_per_class).save_filled(
            folder, self._imputer
        )

    def _select(self, folder: str) -> None:
        scorers = self._experiment.fit_all(self._candidates)
        outcomes_df = self._experiment.outcomes(scorers)
        importance_df = self._experiment.importance(
            scorers[select_best_model(outcomes_df)]
        )
        write_evaluation(
            folder,
            outcomes_df,
            importance=importance_df,
            top_features=summarise_top_features(importance_df),
        )

    def _train(self, folder: str) -> None:
        model_name = select_best_model(
            self._report(
                "select", "metrics", {"model_name": "string", **_OUTCOMES_SCHEMA}
            )
        )
        reduced_experiment = self._experiment.narrowed(self._importance)
        scorer, ranges = run_concurrently(
            self._spark,
            partial(reduced_experiment.fit, model_name),
            reduced_experiment.ranges,
        )
        save_model(self._spark, scorer, f"{folder}/model", ranges)
        write_evaluation(folder, self._experiment.outcomes({model_name: scorer}))

    def _explain(self, folder: str) -> None:
        reduced_experiment = self._experiment.narrowed(self._importance)
        scorer, sampled_cases, vocabulary = run_concurrently(
            self._spark,
            partial(load_model, self._spark, self._saved("train", "model")),
            partial(reduced_experiment.draw_test_cases, CASE_STUDY_SAMPLES, [1]),
            partial(
                probes.read_vocabulary,
                self._tables["concept_members"],
                reduced_experiment.features,
            ),
        )
        explanations = {
            "feature_explanations": explain_by_features(
                sampled_cases, scorer, scorer.ranges
            ),
            "concept_explanations": explain_by_concepts(
                sampled_cases, scorer, scorer.ranges, vocabulary
            ),
        }
        write_csvs(folder, explanations)
        write_reports(
            folder, vocabulary=probes.vocabulary_to_df(self._spark, vocabulary)
        )

    @cached_property
    def _experiment(self) -> Experiment:
        cases_df = read_training_files(
            self._spark,
            self._saved("prepare", "features"),
            self._saved("prepare", "target"),
        )
        matrix_df = self._spark.read.parquet(
            self._saved("extract", "admission_matrix.parquet")
        )
        already_dropped = set(matrix_df.columns).difference(cases_df.columns)
        return Experiment.split(cases_df).without(
            [name for name in self._drop if name not in already_dropped]
        )

    @cached_property
    def _importance(self) -> DataFrame:
        return self._report(
            "select",
            "importance",
            {"feature": "string", "kept": "boolean", "importance_rank": "int"},
        )

    def _saved(self, stage: str, name: str) -> str:
        return f"{self.log.finished()[stage]}/{name}"

    def _report(self, stage: str, name: str, schema: dict[str, str]) -> DataFrame:
        return read_csv(self._spark, self._saved(stage, name), schema)


def resistance_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str | Sequence[str] = MAIN_MODEL,
    drop: Sequence[str] = DISCHARGE_FEATURES,
    rows_per_class: int | None = None,
    imputer: str = "median",
) -> DataFrame:
    """Run the extract, prepare, select, train and explain stages and return a one-row summary.

    Given several model names, the most accurate model is selected. ``rows_per_class`` sets the class-balanced sample
    size (at most 20,000 by default), and ``imputer`` is ``median`` or ``iterative``. A rerun on the same ``output_dir``
    skips completed stages, and fails if the settings, input directory or input table sizes have changed.
    """
    table_paths = [f"{data_dir}/{name}.parquet" for name in _RAW_TABLES]
    input_sizes = {path: StoragePath(spark, path).size() for path in table_paths}
    study_dir = resolve_output_dir(spark, output_dir, "resistance_study")
    study = Study(
        spark,
        Tables(spark, data_dir),
        study_dir,
        model_name,
        drop,
        rows_per_class,
        imputer,
        input_sizes,
    )
    study.run()
    return study.summary()


def _validate_settings_unchanged(
    spark: SparkSession, folder: str, settings: Mapping[str, object]
) -> None:
    settings_df = create_literal_df(spark, [[json.dumps(settings)]], "settings string")
    saved = json.loads(
        spark.read.text(
            StepLog(spark, folder).run("first", settings_df.write.text)
        ).first()[0]
    )
    if changed := [
        f"{name}={saved.get(name)}"
        for name, value in settings.items()
        if value != saved.get(name)
    ]:
        raise ValueError(
            f"This study was started with {', '.join(changed)}; use another output folder"
        )
