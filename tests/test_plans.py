"""Tests for the scans, joins and shuffles in physical plans, which determine whether a job scales to large tables."""

import re

import pytest

from wardsight.models.scorers import FormulaScorer
from wardsight.operators.cohort import (
    build_admission_matrix,
    build_susceptibility_matrix,
)
from wardsight.plans import (
    audits,
    evaluation,
    explanation,
    exploration,
    extraction,
    preparation,
    sampling,
    selection,
)
from wardsight.sources.tables import Tables


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("build", "required"),
    [(build_admission_matrix, "valuenum"), (build_susceptibility_matrix, "hadm_id")],
)
def test_matrices_scan_labs_once_with_pruning_and_pushdown_and_no_python_udfs(
    spark, tiny_dir, plan_of, build, required
):
    plan = plan_of(build(Tables(spark, tiny_dir)))
    (scan,) = [node for node in plan.split("\n\n") if "labevents.parquet" in node]
    assert (
        "struct<hadm_id:bigint,itemid:bigint,charttime:timestamp_ntz,valuenum:double>"
        in scan
    )
    assert re.search(rf"PushedFilters: \[.*IsNotNull\({required}\)", scan)
    assert not re.search("remark|Python|SinglePartition|NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    "job",
    [
        evaluation.score_cases,
        sampling.holdout_split,
        preparation.impute_median,
        preparation.missing_indicators,
    ],
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(
    spark, tiny_dir, plan_of, job
):
    assert not re.search("Exchange|Python", plan_of(job(spark, tiny_dir)))


@pytest.mark.parametrize(
    "job",
    [
        audits.panel_coverage_audit,
        exploration.resistance_by_exposure,
        extraction.point_in_time_matrix,
        preparation.one_hot_encode,
        preparation.group_rare_categories,
        sampling.balanced_sample,
        sampling.class_weights,
        sampling.patient_grouped_folds,
        selection.concept_shuffle_importance,
    ],
)
def test_jobs_avoid_cross_joins_and_single_partition_exchanges(
    spark, tiny_dir, plan_of, job
):
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian|BatchEvalPython",
        plan_of(job(spark, tiny_dir)),
    )


def test_explanations_evaluate_udf_once_with_no_downstream_shuffle(
    spark, tiny_dir, plan_of
):
    plan_tree = plan_of(explanation.explanations_by_value(spark, tiny_dir)).split(
        "\n\n"
    )[0]
    assert plan_tree.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan_tree.split("ArrowEvalPython")[0]


def test_black_box_perturbations_are_not_shuffled_or_broadcast(
    spark, tiny_dir, plan_of
):
    features = Tables(spark, tiny_dir)["training_set"].columns[1:-1]
    model = FormulaScorer(f"1 / (1 + exp(-greatest({', '.join(features)})))", features)
    plan_tree = plan_of(
        explanation.explain_features_sampled(spark, tiny_dir, model, samples=1_000)
    ).split("\n\n")[0]
    exchanges = re.findall(r"(\w*Exchange) .*\n.*- (\w+)", plan_tree)
    assert len(features) == 119 and exchanges == [
        ("Exchange", "Project"),
        ("BroadcastExchange", "LocalTableScan"),
    ]
    assert "Generate" not in plan_tree.split("Exchange", 1)[1]
