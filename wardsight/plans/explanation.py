"""Jobs that explain a stored model's predictions using contextual importance, utility and influence.

Each job's ``model`` is a fitted scorer or the path to a saved model. It defaults to the ``risk_rules`` table.
``where`` is a SQL predicate that overrides the default filter for resistant cases, such as ``row_id IN (7, 12)``.

Features are varied within the training ranges saved with the model, falling back to the ranges of the input cases.
Single-feature explanations of boosted trees are exact over every real value in range. Other models use sampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact

from wardsight.clinical import CASE_KEY, LABEL
from wardsight.functions.columns import (
    typed_array,
    columns_except,
    quote,
    select_columns,
    string_literal,
)
from wardsight.models.rules import RuleModel
from wardsight.models.scorers import Scorer
from wardsight.models.store import load_model, resolve_model, save_model
from wardsight.operators import probes
from wardsight.operators.explanation import (
    SCORE_COLUMNS,
    drill_down,
    explain,
    summarise_explanations,
    with_normalised_input,
    with_range,
    drop_negligible,
)
from wardsight.operators.summaries import RANGE_STATISTICS, column_summary, value_ranges
from wardsight.plans.evaluation import (
    flag_and_impute,
    build_measured_admissions,
    compute_model_medians,
)
from wardsight.runtime import checkpoint_df, run_concurrently, resolve_output_dir
from wardsight.sources.csv_files import write_csv, write_reports
from wardsight.sources.tables import Tables, read_table

DRILL_DOWN_CONCEPT = "acid_base"
RESISTANT_CASES_FILTER = f"{LABEL} = 1"
_FEATURE_EXPLANATION_COLUMNS = (
    CASE_KEY,
    "unit AS feature",
    "input_value",
    *SCORE_COLUMNS,
)


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's min and max, the bounds within which explanations vary it."""
    cases = read_table(spark, data_dir, "training_set")
    return column_summary(
        cases, columns_except(cases, CASE_KEY, LABEL), RANGE_STATISTICS
    ).drop("row_count")


def explain_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Scorer | str | None = None,
    where: str = RESISTANT_CASES_FILTER,
) -> DataFrame:
    """Explain each resistant case by the features that can affect its score. Writes ``explanations`` as CSV."""
    cases, scorer, ranges = _load_explanation_inputs(spark, data_dir, model)
    explained = explain(
        cases.filter(where), scorer, _choose_probes(ranges, scorer), [CASE_KEY]
    )
    result = checkpoint_df(
        drop_negligible(explained).selectExpr(*_FEATURE_EXPLANATION_COLUMNS)
    )
    write_csv(
        result,
        f"{resolve_output_dir(spark, output_dir, 'explain_features')}/explanations",
    )
    return result


def explain_features_sampled(
    spark: SparkSession,
    data_dir: str,
    model: Scorer | str | None = None,
    where: str = RESISTANT_CASES_FILTER,
    samples: int = probes.FEATURE_SAMPLES,
) -> DataFrame:
    """Explain each resistant case per feature using evenly spaced probes, treating the model as a black box."""
    cases, scorer, ranges = _load_explanation_inputs(spark, data_dir, model)
    explained = explain(
        cases.filter(where),
        scorer,
        probes.build_grid_probes(ranges, samples),
        [CASE_KEY],
    )
    return explained.selectExpr(*_FEATURE_EXPLANATION_COLUMNS)


def explanations_by_value(
    spark: SparkSession, data_dir: str, model: Scorer | str | None = None
) -> DataFrame:
    """Return beeswarm plot data for all cases: importance, utility and influence by normalised feature value."""
    cases, scorer, ranges = _load_explanation_inputs(spark, data_dir, model)
    explained = with_normalised_input(
        explain(cases, scorer, _choose_probes(ranges, scorer), [CASE_KEY]), ranges
    )
    unpivoted = explained.unpivot(
        [CASE_KEY, "unit", "norm_value"], ["ci", "cu", "cinfl"], "measure", "score"
    )
    return unpivoted.selectExpr(
        CASE_KEY, "unit AS feature", "measure", "norm_value", "score"
    )


def explanation_summary(
    spark: SparkSession, data_dir: str, model: Scorer | str | None = None
) -> DataFrame:
    """Compute mean importance and influence over all cases, grouped by feature and outcome class."""
    cases, scorer, ranges = _load_explanation_inputs(spark, data_dir, model)
    explained = explain(
        cases, scorer, _choose_probes(ranges, scorer), [CASE_KEY, LABEL]
    )
    return summarise_explanations(
        explained.withColumnRenamed("unit", "feature"), ["feature", LABEL]
    )


def explain_concepts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Scorer | str | None = None,
    where: str = RESISTANT_CASES_FILTER,
    samples: int = probes.CONCEPT_SAMPLES,
) -> DataFrame:
    """Explain each resistant case by clinical concept, varying each concept's member features jointly.

    Writes the ``vocabulary``, filtered to the model's features.
    """
    cases, scorer, ranges = _load_explanation_inputs(spark, data_dir, model)
    vocabulary = probes.read_vocabulary(
        read_table(spark, data_dir, "concept_members"), scorer.features
    )
    folder = resolve_output_dir(spark, output_dir, "explain_concepts")
    write_reports(folder, vocabulary=probes.vocabulary_to_df(spark, vocabulary))
    explained = explain(
        cases.filter(where),
        scorer,
        probes.build_joint_probes(vocabulary, ranges, samples),
        [CASE_KEY],
    )
    return explained.selectExpr(
        CASE_KEY, "unit AS concept", "member_count", *SCORE_COLUMNS
    )


def explain_concept_members(
    spark: SparkSession,
    data_dir: str,
    model: Scorer | str | None = None,
    where: str = RESISTANT_CASES_FILTER,
    concept: str = DRILL_DOWN_CONCEPT,
    samples: int = probes.CONCEPT_SAMPLES,
) -> DataFrame:
    """Measure each member feature's individual effect relative to the whole ``concept``, for each resistant case."""
    cases, scorer, ranges = _load_explanation_inputs(spark, data_dir, model)
    vocabulary = probes.read_vocabulary(
        read_table(spark, data_dir, "concept_members"), scorer.features
    )
    explained = drill_down(
        cases.filter(where), scorer, vocabulary, concept, ranges, [CASE_KEY], samples
    )
    members = explained.filter("unit_kind = 'member'")
    return members.selectExpr(
        CASE_KEY, "unit AS feature", "concept_ymin", "concept_ymax", *SCORE_COLUMNS
    )


def explain_new_admissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Scorer | str | None = None,
) -> DataFrame:
    """Explain each raw admission's prediction. Uses the model's training ranges, so it works on a single admission.

    If the model lacks ranges or medians, they are computed from the training set and the cohort export respectively,
    and the model is saved to a ``model`` folder. Pass that folder as ``model`` in later runs to skip reading both
    tables. ``was_filled`` flags median-imputed values, and ``out_of_range`` flags values outside the training range.
    """
    tables, scorer = Tables(spark, data_dir), resolve_model(spark, data_dir, model)
    if scorer.ranges is None or scorer.medians is None:
        ranges, medians = run_concurrently(
            spark,
            lambda: scorer.ranges
            or value_ranges(tables["training_set"], scorer.features),
            lambda: scorer.medians
            or compute_model_medians(scorer, tables["cohort_export"]),
        )
        model_dir = (
            f"{resolve_output_dir(spark, output_dir, 'explain_new_admissions')}/model"
        )
        save_model(spark, scorer, model_dir, ranges, medians)
        scorer = load_model(spark, model_dir)
    null_features = typed_array(
        (
            f"IF({quote(name)} IS NULL, {string_literal(name)}, NULL)"
            for name in scorer.medians
        ),
        "STRING",
    )
    imputed = flag_and_impute(
        build_measured_admissions(tables).withColumn(
            "filled", array_compact(null_features)
        ),
        scorer.medians,
    )
    cases = checkpoint_df(
        select_columns(imputed, ["hadm_id", "filled", *scorer.features])
    )
    ranges = {name: scorer.ranges[name] for name in scorer.features}
    return with_range(
        explain(cases, scorer, _choose_probes(ranges, scorer), ["hadm_id", "filled"]),
        ranges,
    ).selectExpr(
        "hadm_id",
        "unit AS feature",
        "input_value",
        "array_contains(filled, unit) AS was_filled",
        "coalesce(input_value NOT BETWEEN range_min AND range_max, false) AS out_of_range",
        *SCORE_COLUMNS,
    )


def _load_explanation_inputs(
    spark: SparkSession, data_dir: str, model: Scorer | str | None
) -> tuple[DataFrame, Scorer, probes.Ranges]:
    cases = read_table(spark, data_dir, "training_set")
    scorer = resolve_model(spark, data_dir, model)
    ranges = scorer.ranges or value_ranges(cases, scorer.features)
    return cases, scorer, {name: ranges[name] for name in scorer.features}


def _choose_probes(ranges: probes.Ranges, scorer: Scorer) -> list[probes.Probe]:
    return (
        probes.build_exhaustive_probes(ranges, scorer)
        if isinstance(scorer, RuleModel)
        else probes.build_grid_probes(ranges)
    )
