"""Save and load fitted models of any supported type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from wardsight.models.rules import RuleModel
from wardsight.models.scorers import FormulaScorer, Scorer, SparkMLScorer
from wardsight.runtime import create_literal_df
from wardsight.sources.tables import read_table

_METADATA_SCHEMA = (
    "kind string, features array<string>, formula string, "
    "ranges map<string, array<double>>, medians map<string, double>"
)


def save_model(
    spark: SparkSession,
    scorer: Scorer,
    folder: str,
    ranges: Mapping[str, tuple[float, float]] | None = None,
    medians: Mapping[str, float] | None = None,
) -> None:
    """Save a model to a new folder. Boosted trees are written as a ``risk_rules`` table.

    Pass the training data's ``ranges`` and ``medians`` so that even a single new case can be imputed and explained.
    """
    formula = None
    if isinstance(scorer, RuleModel):
        kind = "rules"
        scorer.to_table(spark).coalesce(1).write.parquet(f"{folder}/risk_rules.parquet")
    elif isinstance(scorer, SparkMLScorer):
        kind = "spark_ml"
        PipelineModel([scorer.model]).save(f"{folder}/spark_ml")
    elif isinstance(scorer, FormulaScorer):
        kind, formula = "formula", scorer.formula
    else:
        raise TypeError(f"Cannot save a {type(scorer).__name__}")
    metadata = (kind, list(scorer.features), formula, ranges, medians)
    create_literal_df(spark, [metadata], _METADATA_SCHEMA).write.json(
        f"{folder}/description"
    )


def load_model(spark: SparkSession, folder: str) -> Scorer:
    """Load a model written by ``save_model``."""
    metadata = spark.read.json(f"{folder}/description", _METADATA_SCHEMA).first()
    if metadata.kind == "rules":
        scorer = RuleModel.from_table(read_table(spark, folder, "risk_rules"))
    elif metadata.kind == "spark_ml":
        scorer = SparkMLScorer(
            PipelineModel.load(f"{folder}/spark_ml").stages[0], metadata.features
        )
    else:
        scorer = FormulaScorer(metadata.formula, metadata.features)
    if metadata.ranges is not None:
        scorer.ranges = {
            name: tuple(bounds) for name, bounds in sorted(metadata.ranges.items())
        }
    scorer.medians = metadata.medians
    return scorer


def resolve_model(
    spark: SparkSession, data_dir: str, model: Scorer | str | None
) -> Scorer:
    """Return ``model`` if it is a scorer, load it if it is a path, or read the ``risk_rules`` table if it is None."""
    if model is None:
        return RuleModel.from_table(read_table(spark, data_dir, "risk_rules"))
    return load_model(spark, model) if isinstance(model, str) else model
