"""Tests for rule models, gradient boosting, the candidate models and evaluation metrics."""

from dataclasses import replace
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, nullif, when

from tests.support import pairwise_auc, rule_probabilities, read_parquet_table
from wardsight.functions.columns import SchemaError
from wardsight.models import rules as rules_module
from wardsight.models.boosting import BoostingSettings, fit_boosted_trees
from wardsight.models.catalog import MODEL_NAMES, fit_model
from wardsight.models.rules import Rule, RuleModel, RuleTest
from wardsight.operators import metrics
from wardsight.operators.blocks import RowBlocks
from wardsight.operators.sampling import held_out
from wardsight.plans.experiment import Experiment
from wardsight.runtime import run_concurrently, create_literal_df
from wardsight.sources.tables import read_table

FAST_SETTINGS = BoostingSettings(
    max_trees=30, learning_rate=0.3, depth=3, validation_share=0
)
FOUR_TASK_SETTINGS = replace(FAST_SETTINGS, min_rows_per_task=12_000)


@pytest.fixture(scope="module")
def planted(spark):
    """Imbalanced synthetic data whose label depends on an interaction of a and b. The other two features have no signal."""
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        rng.integers(0, 12, size=(40_000, 3)).astype(float), columns=["a", "b", "noise"]
    )
    pdf["fixed"] = 1.0
    pdf["label"] = (
        rng.random(len(pdf)) < np.where((pdf.a > 6) & (pdf.b <= 4), 0.8, 0.1)
    ).astype("int32")
    return pdf, spark.createDataFrame(pdf.reset_index()).cache()


def fit(df, settings):
    return fit_boosted_trees(
        df, ["fixed", "a", "b", "noise"], "label", "index", settings
    )


@pytest.mark.parametrize("sql_limit", [0, 1_000])
def test_rules_have_open_lower_and_closed_upper_bounds(spark, monkeypatch, sql_limit):
    monkeypatch.setattr(rules_module, "MAX_TESTS_AS_SQL", sql_limit)
    model = RuleModel(
        [
            Rule((), 0.1),
            Rule((RuleTest("x", 1.0, None), RuleTest("x", None, 2.0)), -0.1),
            Rule((RuleTest("x", 2.0, None), RuleTest("y", None, None)), 3.0),
        ]
    )
    rows = [
        (1.0, 0),
        (2.0, 0),
        (2.5, 0),
        (2.5, None),
        (None, 0),
        (float("nan"), 0),
        (np.inf, -np.inf),
    ]
    scored_rows = model.score(
        create_literal_df(spark, rows, "x double, y double")
    ).collect()
    margins = np.array([0.1, 0, 3.1, 0.1, 0.1, 0.1, 3.1])
    assert [row.p1 for row in scored_rows] == pytest.approx(1 / (1 + np.exp(-margins)))
    assert (scored_rows[1].p1, scored_rows[1].prediction) == (0.5, 0)
    with pytest.raises(SchemaError, match="lacks required columns: y"):
        model.score(spark.range(1).toDF("x"))


def test_empty_rule_model_scores_one_half(spark):
    assert RuleModel([]).score(spark.range(1)).first() == (0, 0.5, 0)


def test_leaf_weights_equal_regularised_newton_step_on_previous_residuals(planted):
    pdf, df = planted
    fitted = fit(df, FAST_SETTINGS)
    sample_weight = len(pdf) / (2 * pdf.label.map(pdf.label.value_counts()))
    assert len(fitted.trees) == len(fitted.losses) == 30
    for tree_index, tree in enumerate(fitted.trees):
        p1 = rule_probabilities(fitted.model(tree_index).rules, pdf)
        leaf_masks = [
            rule_probabilities([(leaf.tests, 1.0)], pdf) > 0.5 for leaf in tree
        ]
        assert (np.sum(leaf_masks, axis=0) == 1).all()
        for leaf, mask in zip(tree, leaf_masks):
            newton_step = (sample_weight * (pdf.label - p1))[mask].sum() / (
                (sample_weight * p1 * (1 - p1))[mask].sum() + 0.1
            )
            assert leaf.weight == pytest.approx(0.3 * newton_step, abs=1e-6)
            assert mask.sum() >= 20 and len(leaf.tests) <= 3
    p1 = rule_probabilities(fitted.model().rules, pdf)
    log_loss = -np.log(np.where(pdf.label, p1, 1 - p1))
    assert fitted.losses[-1].train == pytest.approx(
        (sample_weight * log_loss).mean(), abs=1e-6
    )


def test_every_split_maximises_gain_on_current_residuals(planted):
    pdf, df = planted
    fitted = fit(
        df,
        replace(
            FOUR_TASK_SETTINGS,
            max_trees=7,
            depth=4,
            min_leaf_rows=1_500,
            balance_classes=False,
        ),
    )

    def structure_score(node):
        return node.gradient.sum() ** 2 / (node.curvature.sum() + 0.1)

    def assert_best_splits(node, paths, depth):
        gains = {}
        for feature in ("a", "b", "noise"):
            histogram = node.groupby(feature)[["gradient", "curvature", "fixed"]].sum()
            for threshold in histogram.index:
                left = histogram[histogram.index <= threshold]
                right = histogram[histogram.index > threshold]
                if min(left.fixed.sum(), right.fixed.sum()) >= 1_500:
                    gains[feature, threshold] = (
                        structure_score(left)
                        + structure_score(right)
                        - structure_score(node)
                    )
        if paths == [()]:
            assert depth == 4 or max(gains.values(), default=0) < 1e-6
            return
        feature, _, threshold = paths[0][0]
        assert gains[feature, threshold] == pytest.approx(max(gains.values()), rel=1e-5)
        assert_best_splits(
            node[node[feature] <= threshold],
            [path[1:] for path in paths if path[0].upto == threshold],
            depth + 1,
        )
        assert_best_splits(
            node[node[feature] > threshold],
            [path[1:] for path in paths if path[0].above == threshold],
            depth + 1,
        )

    for tree_index, tree in enumerate(fitted.trees):
        p1 = rule_probabilities(fitted.model(tree_index).rules, pdf)
        assert_best_splits(
            pdf.assign(gradient=p1 - pdf.label, curvature=p1 * (1 - p1)),
            [leaf.tests for leaf in tree],
            0,
        )


def test_first_tree_recovers_true_splits(planted):
    (tree,) = fit(planted[1], replace(FAST_SETTINGS, max_trees=1, depth=2)).trees
    assert set(max(tree, key=lambda leaf: leaf.weight).tests) == {
        ("a", 6.0, None),
        ("b", None, 4.0),
    }


def test_boosted_trees_are_independent_of_partitioning_and_validation_rows(planted):
    df = planted[1]
    settings = replace(FAST_SETTINGS, max_trees=6, validation_share=0.1)
    is_validation = held_out(df, "index", 0.1, settings.seed, "validation")
    corrupted_df = df.withColumns(
        {
            name: when(is_validation, 1).otherwise(col(name))
            for name in ("a", "b", "label")
        }
    )
    assert (
        fit(
            corrupted_df.repartition(7), replace(settings, min_rows_per_task=12_000)
        ).trees
        == fit(df, settings).trees
    )


def test_boosting_recovers_from_cache_eviction(spark, planted, monkeypatch):
    expected = fit(planted[1], FAST_SETTINGS)
    original_total = RowBlocks.total
    scan_counter = count()

    def total_with_cache_eviction(blocks, summarise):
        if next(scan_counter) in (3, 29, 85):
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                spark._jvm.org.apache.spark.SparkEnv.get().blockManager().removeRdd(
                    rdd_id
                )
        return original_total(blocks, summarise)

    monkeypatch.setattr(RowBlocks, "total", total_with_cache_eviction)
    assert fit(planted[1], FOUR_TASK_SETTINGS) == expected
    assert next(scan_counter) > 85


def test_boosting_rejects_missing_values(planted):
    with pytest.raises(Exception, match="fill null and NaN values first"):
        fit(planted[1].withColumn("a", nullif("a", lit(3.0))), FAST_SETTINGS)


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_single_class_or_no_features_yields_constant_model(planted, name):
    df = planted[1]
    assert (
        fit_model(name, df.where("label = 1"), ["a"], "label", "index")
        .score(df)
        .first()
        .p1
        == 1.0
    )
    assert fit_model(name, df, [], "label", "index").score(df).first().p1 == 0.0


def test_models_are_independent_of_test_labels_and_data_layout(
    spark, tiny_dir, awkward_dir
):
    experiment = Experiment.split(read_table(spark, tiny_dir, "training_set"))
    alt_layout_df = Experiment.split(
        read_table(spark, awkward_dir, "training_set")
    ).cases
    flipped_df = alt_layout_df.withColumn(
        "had_resistance", expr("IF(split = 'test', 1 - had_resistance, had_resistance)")
    )

    def fit_and_score(cases_df, model_name):
        scorer = replace(
            experiment, cases=cases_df, features=["age", "los_hours", "wbc_max"]
        ).fit(model_name)
        return dict(scorer.score(cases_df).select("row_id", "p1").collect())

    tasks = [
        partial(fit_and_score, cases_df, model_name)
        for model_name in MODEL_NAMES
        for cases_df in (experiment.cases, flipped_df)
    ]
    results = run_concurrently(spark, *tasks)
    assert results[0::2] == results[1::2]


@pytest.fixture(scope="module")
def cases(data_dir):
    return (
        read_parquet_table(data_dir, "training_set")
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )


def test_metrics_use_positive_class_and_are_zero_when_undefined(spark):
    confusion_df = create_literal_df(
        spark,
        [(2, 2, 1, 3), (0, 0, 0, 5), (0, 0, 0, 0)],
        "tp long, fp long, fn long, tn long",
    )
    assert [row[4:] for row in metrics.with_metrics(confusion_df).collect()] == [
        pytest.approx((0.625, 4 / 7, 2 / 3, 0.5)),
        (1.0, 0.0, 0.0, 0.0),
        (0.0, 0.0, 0.0, 0.0),
    ]


@pytest.mark.parametrize("shape", ["spread", "tied", "crowded", "three_positives"])
def test_exact_and_approximate_auc_match_pairwise_auc(spark, shape):
    rng = np.random.default_rng(5)
    labels = (np.arange(6_000) < (3 if shape == "three_positives" else 2_500)).astype(
        int
    )
    scores = 1 / (1 + np.exp(-rng.normal(labels)))
    scores = {"tied": scores.round(1), "crowded": 0.5 + scores * 1e-9}.get(
        shape, scores
    )
    scored_df = spark.createDataFrame(
        pd.DataFrame({"label": labels, "p1": scores})
    ).repartition(9)
    class_counts = (labels.sum(), 6_000 - labels.sum())
    expected_auc = pairwise_auc(scores, labels)
    assert metrics.exact_auc(scored_df, "label").first() == (
        *class_counts,
        pytest.approx(expected_auc, abs=1e-12),
    )
    assert metrics.approximate_auc(scored_df, "label").first() == (
        *class_counts,
        pytest.approx(expected_auc, abs=0.002),
    )


@pytest.mark.parametrize("area", [metrics.exact_auc, metrics.approximate_auc])
@pytest.mark.parametrize("rows", [0, 4])
def test_auc_is_null_without_both_classes(spark, area, rows):
    assert area(
        spark.range(rows).selectExpr("1 AS label", "id / 4 AS p1"), "label"
    ).collect() == [(rows, 0, None)]
