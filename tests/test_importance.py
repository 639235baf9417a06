"""Tests for permutation importance against its exact expected value, and for the feature selection jobs."""

from functools import partial

import numpy as np
import pytest

from tests.awkward import copy_tables
from tests.support import (
    BlackBoxScorer,
    rule_probabilities,
    read_csv_folder,
    read_parquet_table,
)
from wardsight.functions.columns import SchemaError
from wardsight.models.scorers import FormulaScorer
from wardsight.models.store import resolve_model
from wardsight.operators.importance import (
    feature_importance,
    group_importance,
    kept_features,
    summarise_top_features,
)
from wardsight.plans import selection
from wardsight.runtime import run_concurrently
from wardsight.sources.csv_files import to_indexed_tables, write_csvs
from wardsight.sources.tables import read_table


def expected_accuracy_drop(model, cases_pdf, permuted_cols):
    """Return the exact expected accuracy drop by pairing every row with every row's `permuted_cols` values."""
    donors_pdf = cases_pdf[permuted_cols].value_counts().reset_index(name="weight")
    pairs_pdf = cases_pdf.drop(columns=permuted_cols).merge(donors_pdf, how="cross")
    correct_before, correct_after = (
        (rule_probabilities(model.rules, pdf) > 0.5) == pdf.had_resistance
        for pdf in (cases_pdf, pairs_pdf)
    )
    return correct_before.mean() - np.average(correct_after, weights=pairs_pdf.weight)


@pytest.fixture(scope="module")
def stored_model(spark, data_dir):
    model = resolve_model(spark, data_dir, None)
    return (
        model,
        read_parquet_table(data_dir, "training_set").to_pandas()[
            [*model.features, "had_resistance"]
        ],
    )


def test_feature_importance_is_close_to_expected_value(spark, data_dir, stored_model):
    model, cases_pdf = stored_model
    ranking = (
        selection.shuffle_importance(spark, data_dir)
        .orderBy("importance_rank")
        .collect()
    )
    assert [row.importance_rank for row in ranking] == list(range(1, 120))
    assert ranking == sorted(ranking, key=lambda row: (-row.importance, row.feature))
    for row in ranking:
        assert row.kept == (row.importance > 0)
        assert row.importance * 10_000 == pytest.approx(round(row.importance * 10_000))
        if row.feature in model.features:
            assert abs(
                row.importance - expected_accuracy_drop(model, cases_pdf, [row.feature])
            ) <= 0.7 / np.sqrt(1_000)
            assert row.importance_std <= 1 / np.sqrt(1_000)
        else:
            assert (row.importance, row.importance_std) == (0.0, 0.0)

    *top_rows, other_row = sorted(
        selection.top_features_with_rest(spark, data_dir).collect()
    )
    assert [(row.feature, row.importance) for row in top_rows] == [
        (row.feature, row.importance) for row in ranking[:8]
    ]
    assert other_row[:3] == (9, "All Other Features (111)", 111)
    assert other_row.importance == pytest.approx(
        np.mean([row.importance for row in ranking[8:]])
    )


def test_concept_importance_is_close_to_expected_value(spark, data_dir, stored_model):
    model, cases_pdf = stored_model
    members_pdf = read_parquet_table(data_dir, "concept_members").to_pandas()
    concept_features = (
        members_pdf[members_pdf.feature.isin(model.features)]
        .groupby("concept")
        .feature.agg(list)
    )
    rows = selection.concept_shuffle_importance(spark, data_dir).collect()
    assert {row.concept: row.member_count for row in rows} == dict(
        concept_features.map(len)
    )
    for row in rows:
        assert abs(
            row.importance
            - expected_accuracy_drop(model, cases_pdf, concept_features[row.concept])
        ) <= 0.7 / np.sqrt(1_000)


@pytest.mark.parametrize(
    "job", [selection.shuffle_importance, selection.concept_shuffle_importance]
)
def test_black_box_scorer_matches_rule_model_fast_path(
    spark, data_dir, stored_model, job
):
    assert sorted(
        job(spark, data_dir, BlackBoxScorer(stored_model[0])).collect()
    ) == sorted(job(spark, data_dir).collect())


def test_importance_is_independent_of_data_layout(spark, tiny_dir, awkward_dir):
    expected, actual = (
        selection.shuffle_importance(spark, input_dir).collect()
        for input_dir in (tiny_dir, awkward_dir)
    )
    assert sorted(expected) == sorted(actual)


def test_grouped_features_are_permuted_together(spark):
    df = spark.range(2_000).selectExpr(
        "id", "int(id < 1000) AS a", "a AS b", "0 AS unused", "1 AS label"
    )
    equality_scorer = FormulaScorer("int(a = b)", ["a", "b"])
    assert group_importance(
        df, equality_scorer, {"both": ["a", "b"]}, "label", "id"
    ).collect() == [("both", 2, 0.0, 0.0)]
    per_feature_df = feature_importance(
        df, equality_scorer, ["unused", "b", "a"], "label", "id"
    )
    assert kept_features(per_feature_df) == ["a", "b"]
    assert [
        (row.feature, round(row.importance, 1))
        for row in sorted(summarise_top_features(per_feature_df).collect())
    ] == [
        ("a", 0.5),
        ("b", 0.5),
        ("unused", 0.0),
    ]


@pytest.fixture(scope="module")
def retrained(side_by_side):
    return side_by_side(selection.select_and_retrain, selection.leakage_ablation)


def test_selection_retrains_on_selected_features(retrained):
    ranking_pdf, output_dir = retrained(selection.select_and_retrain)
    selected_features = list(
        ranking_pdf[ranking_pdf.kept].sort_values("importance_rank").feature
    )
    assert len(ranking_pdf) == 119 and 0 < len(selected_features) < 119
    assert min(ranking_pdf.accuracy_all.min(), ranking_pdf.accuracy_kept.min()) >= 0.70
    assert read_parquet_table(output_dir / "reduced", "training_set").column_names == [
        "row_id",
        *selected_features,
        "had_resistance",
    ]
    assert read_parquet_table(output_dir / "full", "training_set").shape == (1_000, 121)
    assert [
        len(read_csv_folder(output_dir / name))
        for name in ("metrics", "class_report", "top_features")
    ] == [2, 10, 9]


def test_selection_from_indexed_csv_matches_table_input(spark, tiny_dir, tmp_path):
    write_csvs(
        str(tmp_path), to_indexed_tables(read_table(spark, tiny_dir, "training_set"))
    )
    csv_paths = (f"{tmp_path}/features", f"{tmp_path}/target")
    from_csv_df = selection.select_and_retrain(
        spark, "unused", model_name="decision_tree", csv_files=csv_paths
    )
    from_table_df = selection.select_and_retrain(
        spark, tiny_dir, model_name="decision_tree"
    )
    assert sorted(from_csv_df.collect()) == sorted(from_table_df.collect())


def test_ablation_compares_four_models(retrained):
    comparison_pdf, output_dir = retrained(selection.leakage_ablation)
    metrics_pdf = comparison_pdf.set_index(["variant", "stage"])
    assert (
        metrics_pdf.feature_count["with_los", "all"],
        metrics_pdf.feature_count["without_los", "all"],
    ) == (119, 118)
    assert len(metrics_pdf) == 4 and metrics_pdf.accuracy.min() >= 0.68
    assert set(metrics_pdf.tp + metrics_pdf.fp + metrics_pdf.fn + metrics_pdf.tn) == {
        300
    }
    selected_features = list(
        read_csv_folder(output_dir / "without_los" / "kept_features").feature
    )
    assert (
        "los_hours" not in selected_features
        and len(selected_features)
        == metrics_pdf.feature_count["without_los", "selected"]
    )


def test_length_of_stay_does_not_leak_into_ablated_models(spark, tiny_dir, tmp_path):
    # Inject synthetic target leakage by replacing the length of stay with the label.
    training_table = read_parquet_table(tiny_dir, "training_set")
    leaked_label = training_table["had_resistance"].cast("double")
    leaky_table = training_table.set_column(
        training_table.column_names.index("los_hours"), "los_hours", leaked_label
    )

    def run_ablation(input_dir):
        return sorted(
            selection.leakage_ablation(
                spark, input_dir, model_name="gradient_boosting"
            ).collect()
        )

    input_dirs = (tiny_dir, copy_tables(tiny_dir, tmp_path, training_set=leaky_table))
    baseline_rows, leaky_rows = run_concurrently(
        spark, *(partial(run_ablation, input_dir) for input_dir in input_dirs)
    )
    assert leaky_rows[2:] == baseline_rows[2:] and {
        row.variant for row in leaky_rows[2:]
    } == {"without_los"}
    assert [row.accuracy for row in leaky_rows[:2]] == [1, 1]


def test_ablation_rejects_unknown_columns(spark, tiny_dir):
    with pytest.raises(SchemaError, match="los_days"):
        selection.leakage_ablation(spark, tiny_dir, drop=["los_days"])
