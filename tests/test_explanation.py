"""Test contextual importance and utility (CIU) on closed-form models, against brute force, and in the training jobs."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.awkward import copy_tables
from tests.support import (
    BlackBoxScorer,
    rule_probabilities,
    read_csv_folder,
    read_parquet_table,
)
from wardsight.models.rules import Rule, RuleModel, RuleTest
from wardsight.models.scorers import FormulaScorer
from wardsight.models.store import load_model, resolve_model
from wardsight.operators import probes
from wardsight.operators.explanation import drill_down, explain, drop_negligible
from wardsight.plans import case_studies, explanation
from wardsight.plans.experiment import Experiment
from wardsight.sources.tables import read_table

UNIT_RANGES = dict.fromkeys("abcd", (0.0, 1.0))
LINEAR_MODEL = FormulaScorer("0.5 * a + 0.3 * b + 0.2 * c", "abc")
FEATURE_SUBSET = ["los_hours", "age", "wbc_max", "crp_max_missing"]
CONCEPT_JOBS = {
    "acid_base": case_studies.train_and_explain_concepts,
    "inflammation": partial(
        case_studies.train_and_explain_concepts, concept="inflammation"
    ),
}


@pytest.fixture
def case(spark):
    return spark.range(1).selectExpr(
        "id", "0.8D AS a", "0.5D AS b", "0D AS c", "0.4D AS d"
    )


def explanations_by_unit(explanations):
    return {
        row.unit: pytest.approx((row.ymin, row.ymax, row.ci, row.cu, row.cinfl))
        for row in explanations.collect()
    }


def assert_consistent(frame):
    span = frame.ymax - frame.ymin
    assert (
        (frame.ymin >= 0)
        & (frame.ymin <= frame.outval)
        & (frame.outval <= frame.ymax)
        & (frame.ymax <= 1)
    ).all()
    assert frame.ci.between(0, 1).all()
    np.testing.assert_allclose(frame.cu, ((frame.outval - frame.ymin) / span).fillna(0))
    np.testing.assert_allclose(frame.cinfl, frame.ci * (frame.cu - 0.5))


def test_linear_model_explanations_match_closed_form(case):
    explained = explain(
        case, LINEAR_MODEL, probes.build_grid_probes(UNIT_RANGES), ["id"]
    )
    assert explanations_by_unit(explained) == {
        "a": (0.15, 0.65, 0.5, 0.8, 0.15),
        "b": (0.4, 0.7, 0.3, 0.5, 0),
        "c": (0.55, 0.75, 0.2, 0, -0.1),
        "d": (0.55, 0.55, 0, 0, 0),
    }
    assert set(explanations_by_unit(drop_negligible(explained))) == {"a", "b", "c"}


def test_member_importance_is_relative_to_parent_concept(case):
    assert explanations_by_unit(
        drill_down(case, LINEAR_MODEL, {"ab": ["a", "b"]}, "ab", UNIT_RANGES, ["id"])
    ) == {
        "ab": (0, 0.8, 0.8, 0.6875, 0.15),
        "a": (0.15, 0.65, 0.625, 0.8, 0.1875),
        "b": (0.4, 0.7, 0.375, 0.5, 0),
    }


def test_concept_members_are_perturbed_jointly(spark):
    origin_df = spark.range(1).selectExpr("id", "0 AS a", "0 AS b", "0 AS c", "0 AS d")
    all_probes = probes.build_grid_probes(UNIT_RANGES) + probes.build_joint_probes(
        {"ab": ["a", "b"]}, UNIT_RANGES
    )
    explained = explain(origin_df, FormulaScorer("a * b", "ab"), all_probes, ["id"])
    assert {row.unit: row.ci for row in explained.collect()} == {
        "a": 0,
        "b": 0,
        "c": 0,
        "d": 0,
        "ab": 1,
    }


def test_exhaustive_probes_find_narrow_peak_and_ignore_cancelling_rules(case):
    complementary_conditions = [RuleTest("b", None, 0.2), RuleTest("b", 0.2, None)]
    cancelling = [
        Rule((condition,), weight)
        for condition in complementary_conditions
        for weight in (0.1, 0.7)
    ]
    out_of_range = [
        Rule((RuleTest("a", 1.0, None),), 9.0),
        Rule((RuleTest("a", None, -0.1),), -9.0),
    ]
    model = RuleModel(
        [
            Rule((RuleTest("a", 0.3, 0.3 + 1e-9),), 2.0),
            Rule((), -0.8),
            *cancelling,
            *out_of_range,
        ]
    )
    (row,) = drop_negligible(
        explain(case, model, probes.build_exhaustive_probes(UNIT_RANGES, model), ["id"])
    ).collect()
    assert (row.unit, row.ymin, row.ymax) == (
        "a",
        pytest.approx(0.5),
        pytest.approx(1 / (1 + np.exp(-2))),
    )


@pytest.mark.parametrize(
    "model", [FormulaScorer("0"), RuleModel([])], ids=["formula", "rules"]
)
def test_constant_model_yields_no_explanations(case, model):
    assert explain(case, model, [], ["id"]).collect() == []
    assert drill_down(case, model, {}, "ab", {}, ["id"]).collect() == []
    assert (
        drop_negligible(
            explain(case, model, probes.build_grid_probes(UNIT_RANGES), ["id"])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "job",
    [
        explanation.explain_features_sampled,
        explanation.explain_concepts,
        explanation.explain_concept_members,
    ],
)
def test_black_box_scorer_matches_rule_model_fast_path(
    spark, tiny_dir, awkward_dir, job
):
    fast_path_df = job(spark, tiny_dir)
    black_box_df = job(
        spark, awkward_dir, model=BlackBoxScorer(resolve_model(spark, tiny_dir, None))
    )
    fast_path, black_box = (
        df.orderBy(df.columns[:2]).toPandas() for df in (fast_path_df, black_box_df)
    )
    pd.testing.assert_frame_equal(fast_path, black_box, rtol=1e-9, atol=1e-12)
    assert_consistent(fast_path)


@pytest.mark.parametrize("name", ["logistic", "decision_tree", "random_forest"])
def test_pruning_equivalent_probe_values_preserves_spark_ml_explanations(
    spark, tiny_dir, name
):
    experiment = Experiment.split(
        read_table(spark, tiny_dir, "training_set").select(
            "row_id", *FEATURE_SUBSET, "had_resistance"
        )
    )
    model = experiment.without(FEATURE_SUBSET[:1]).fit(name)
    grid_probes = probes.build_grid_probes(experiment.ranges())
    pruned_df, full_df = (
        explain(experiment.test, scorer, grid_probes, ["row_id"])
        for scorer in (model, BlackBoxScorer(model))
    )
    assert sorted(pruned_df.collect()) == sorted(full_df.collect())


def test_concept_output_ranges_cover_nearly_all_random_perturbations(
    spark, tiny_dir, tmp_path
):
    model = resolve_model(spark, tiny_dir, None)
    cases = read_parquet_table(tiny_dir, "training_set").to_pandas().set_index("row_id")
    explained = explanation.explain_concepts(spark, tiny_dir, str(tmp_path)).toPandas()
    vocabulary = (
        read_csv_folder(tmp_path / "vocabulary").groupby("concept").feature.agg(list)
    )
    assert len(explained) == cases.had_resistance.sum() * len(vocabulary)
    rng = np.random.default_rng(0)
    for row in explained.sample(40, random_state=0).itertuples():
        members = vocabulary[row.concept]
        variants = cases.loc[[row.row_id] * 3_000, list(model.features)]
        variants[members] = rng.uniform(
            cases[members].min(), cases[members].max(), (3_000, len(members))
        )
        scores = rule_probabilities(model.rules, variants)
        assert row.member_count == len(members)
        assert (
            np.mean((scores < row.ymin - 1e-12) | (scores > row.ymax + 1e-12)) <= 0.02
        )


def test_where_clause_filters_cases_without_changing_explanations(spark, tiny_dir):
    all_rows = explanation.explain_features_sampled(
        spark, tiny_dir, where="true"
    ).collect()
    selected_ids = sorted({row.row_id for row in all_rows})[:2]
    filtered_rows = explanation.explain_features_sampled(
        spark, tiny_dir, where=f"row_id IN {tuple(selected_ids)}"
    ).collect()
    assert len({row.row_id for row in all_rows}) == 100
    assert sorted(filtered_rows) == sorted(
        row for row in all_rows if row.row_id in selected_ids
    )


def test_saved_model_explains_single_admission_without_training_data(
    spark, tiny_dir, tmp_path
):
    all_rows = explanation.explain_new_admissions(
        spark, tiny_dir, str(tmp_path)
    ).collect()
    admissions = read_parquet_table(tiny_dir, "admissions")
    single_admission = admissions.filter(
        [
            hadm_id == all_rows[0].hadm_id
            for hadm_id in admissions["hadm_id"].to_pylist()
        ]
    )
    empty_tables = {
        name: read_parquet_table(tiny_dir, name)[:0]
        for name in ("training_set", "cohort_export", "risk_rules")
    }
    input_dir = copy_tables(
        tiny_dir, tmp_path / "alone", admissions=single_admission, **empty_tables
    )
    explained = explanation.explain_new_admissions(
        spark, input_dir, model=f"{tmp_path}/model"
    ).collect()
    assert sorted(explained) == sorted(
        row for row in all_rows if row.hadm_id == all_rows[0].hadm_id
    )


def test_exact_explanations_are_saved(spark, tiny_dir, tmp_path):
    returned = (
        explanation.explain_features(spark, tiny_dir, str(tmp_path))
        .orderBy("row_id", "feature")
        .toPandas()
    )
    saved = read_csv_folder(tmp_path / "explanations").sort_values(
        ["row_id", "feature"], ignore_index=True
    )
    pd.testing.assert_frame_equal(saved, returned, check_exact=True)


@pytest.fixture(scope="module")
def studied(side_by_side):
    other_jobs = (
        case_studies.train_and_explain,
        case_studies.train_and_explain_cohort,
        case_studies.explain_best_model,
    )
    return side_by_side(*other_jobs, *CONCEPT_JOBS.values())


def test_four_resistant_test_cases_are_explained(studied, data_dir):
    cases = read_parquet_table(data_dir, "training_set").to_pandas().set_index("row_id")
    explained, _ = studied(case_studies.train_and_explain)
    assert set(explained.draw) == {1, 2, 3, 4}
    assert (cases.had_resistance[explained.row_id] == 1).all()
    assert all(
        cases.at[row.row_id, row.feature] == row.input_value
        for row in explained.itertuples()
    )
    assert explained.ci.min() > 0 and explained.test_accuracy.min() >= 0.70
    assert_consistent(explained)


def test_train_and_explain_supports_spark_ml_models(spark, tiny_dir):
    explained = case_studies.train_and_explain(
        spark, tiny_dir, model_name="decision_tree"
    ).toPandas()
    assert explained.groupby("draw").size().between(1, 4).all()
    assert_consistent(explained)


def test_balanced_cohort_explanations_cover_every_feature(studied):
    explained, output_dir = studied(case_studies.train_and_explain_cohort)
    assert (
        len(explained.drop_duplicates(["had_resistance", "draw", "feature"]))
        == len(explained)
        == 2_000 * 119
    )
    assert len(read_csv_folder(output_dir / "explanations")) == len(explained)
    assert explained.groupby("had_resistance").outval.mean().diff().iloc[1] >= 0.15
    scaled = explained.groupby("feature").input_value.transform(
        lambda values: (values - values.min()) / np.ptp(values)
    )
    np.testing.assert_allclose(explained.norm_value, scaled)
    assert_consistent(explained)


def test_reduced_model_is_explained_at_concept_and_member_level(studied):
    explained, output_dir = studied(CONCEPT_JOBS["inflammation"])
    vocabulary = read_csv_folder(output_dir / "vocabulary")
    assert "los_hours" not in set(vocabulary.feature)
    assert set(explained.draw) == {1, 2, 3, 4}
    assert_consistent(explained)
    for _, rows in explained.groupby("draw"):
        concepts, members = (
            rows[rows.unit_kind == kind].set_index("unit")
            for kind in ("concept", "member")
        )
        parent = concepts.loc["inflammation"]
        assert rows.outval.nunique() == rows.row_id.nunique() == 1
        assert sorted(concepts.index) == sorted(set(vocabulary.concept))
        assert sorted(members.index) == sorted(
            vocabulary[vocabulary.concept == "inflammation"].feature
        )
        assert parent.ymin <= members.ymin.min() and members.ymax.max() <= parent.ymax
        np.testing.assert_allclose(
            members.ci, (members.ymax - members.ymin) / parent.ci
        )


@pytest.mark.parametrize("concept", CONCEPT_JOBS)
def test_concept_output_ranges_equal_min_max_over_case_and_uniform_samples(
    spark, data_dir, studied, concept
):
    explained, output_dir = studied(CONCEPT_JOBS[concept])
    model = load_model(spark, f"{output_dir}/model")
    cases = read_parquet_table(data_dir, "training_set").to_pandas().set_index("row_id")
    vocabulary = (
        read_csv_folder(output_dir / "vocabulary")
        .groupby("concept")
        .feature.agg(sorted)
    )

    def score_variants(row_id, unit, members):
        low, high = np.array([model.ranges[name] for name in members]).T
        variants = cases.loc[[row_id] * 1_001, list(model.features)].reset_index(
            drop=True
        )
        rng = np.random.default_rng([42, *unit.encode()])
        variants.loc[1:, members] = rng.uniform(low, high, (1_000, len(members)))
        return rule_probabilities(model.rules, variants)

    assert set(explained[explained.unit_kind == "member"].unit) == set(
        vocabulary.get(concept, [])
    )
    for row in explained[explained.draw <= 2].itertuples():
        members = vocabulary[row.unit] if row.unit_kind == "concept" else [row.unit]
        member_scores = (
            [score_variants(row.row_id, name, [name]) for name in members]
            if row.unit == concept
            else []
        )
        all_scores = np.concatenate(
            [score_variants(row.row_id, row.unit, members), *member_scores]
        )
        assert (row.ymin, row.ymax) == pytest.approx(
            (all_scores.min(), all_scores.max())
        )


def test_most_accurate_model_explains_every_resistant_test_admission(
    spark, data_dir, studied
):
    explained, output_dir = studied(case_studies.explain_best_model)
    metrics = read_csv_folder(output_dir / "metrics").sort_values("model_name")
    features = read_csv_folder(output_dir / "features")
    assert list(explained.accuracies[0]) == list(metrics.accuracy) and len(metrics) == 6
    assert set(explained.model_name) == {metrics.model_name[metrics.accuracy.idxmax()]}
    assert metrics.accuracy.max() >= 0.70 and explained.outval.mean() > 0.55
    assert_consistent(explained)
    cases = explained.pivot(index="hadm_id", columns="feature", values="input_value")
    assert cases.shape == (
        (metrics.tp + metrics.fn).max(),
        features.shape[1] - 1,
    ) and cases.size == len(explained)
    export = (
        read_parquet_table(data_dir, "cohort_export")
        .to_pandas()
        .set_index("hadm_id")
        .loc[cases.index]
    )
    assert (export.had_resistance == 1).all() and (
        export.age.fillna(cases.age) == cases.age
    ).all()

    max_ci_row = explained.loc[explained.ci.idxmax()]
    values = [
        max_ci_row.input_value,
        *np.linspace(max_ci_row.range_min, max_ci_row.range_max, 102),
    ]
    variants = spark.createDataFrame(
        cases.loc[[max_ci_row.hadm_id] * 103].assign(**{max_ci_row.feature: values})
    )
    scores = load_model(spark, f"{output_dir}/best_model").score(variants).toPandas().p1
    assert (max_ci_row.outval, max_ci_row.ymin, max_ci_row.ymax) == pytest.approx(
        (scores[0], scores.min(), scores.max())
    )
