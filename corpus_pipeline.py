"""Five-stage pipeline that turns raw documents into a packed training sequence layout.

Each stage takes a Spark session, the previous stage's output and the input directory. All stages except the last
preserve the input columns, including any extra ones. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wardsight.llm.decontamination import drop_contaminated
from wardsight.llm.frames import ensure_parallelism
from wardsight.llm.jobs import build_packing_layout, read_benchmark, read_documents
from wardsight.llm.language_id import fit_language_model
from wardsight.llm.near_dedup import drop_near_duplicates
from wardsight.llm.secret_scan import MASK, redact_secrets
from wardsight.runtime import resolve_output_dir
from wardsight.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and drop documents whose confidence score is below 0.5.

    Null texts and texts with no letters are always dropped. Unlabelled rows are scored like any other row.
    """
    docs = ensure_parallelism(docs)
    return fit_language_model(docs).keep_recognised(docs, min_score=0.5)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per cluster with the smallest ID. Null-ID rows are kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for redacted rows. No rows are dropped and null text stays null."""
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return redact_secrets(docs).withColumns(
        {"n_chars": n_chars} if "n_chars" in docs.columns else {}
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document piece to a 4096-token sequence. Null text is encoded as a single end token."""
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_quotes),
    ("secret_scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each output as Parquet under its stage name, and return the last one."""
    output_root = resolve_output_dir(spark, output_dir, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
