"""Jobs that run the corpus operators on a directory of Parquet tables with production settings.

Each job returns counts and digests instead of full texts and ids, which is useful for auditing a corpus or comparing
two runs. Call the operators directly to get the texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from wardsight.llm.decontamination import contamination
from wardsight.llm.frames import ensure_parallelism
from wardsight.llm.language_id import fit_language_model
from wardsight.llm.near_dedup import cluster_near_duplicates
from wardsight.llm.packing import pack_pieces, split_into_pieces
from wardsight.llm.phrase_index import PhraseIndex
from wardsight.llm.quality import score_quality
from wardsight.llm.secret_scan import STRONG_KINDS, scan_secrets
from wardsight.llm.substring_dedup import remove_repeated_words
from wardsight.llm.suffix_dedup import remove_earlier_seen_bytes
from wardsight.llm.token_files import read_token_files, write_token_files
from wardsight.llm.tokens import tokenizer_file
from wardsight.runtime import resolve_output_dir


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(ensure_parallelism(read_documents(spark, data_dir)))


def earlier_seen_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and summarise the result per document."""
    return remove_earlier_seen_bytes(
        read_documents(spark, data_dir), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 4096-token training sequences."""
    return build_packing_layout(
        ensure_parallelism(read_documents(spark, data_dir)), tokenizer_dir
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its probability of being good quality, and whether it is kept."""
    scored_df = score_quality(
        ensure_parallelism(read_documents(spark, data_dir))
    ).documents
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token files, then read back each document's location and checksum."""
    path = resolve_output_dir(spark, output_dir, "token_export")
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(read_documents(spark, data_dir), path, tokenizer, end_id=0)
    return _with_checksum(read_token_files(spark, path))


def benchmark_contamination(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a phrase index of the corpus, and report each document's overlap with the benchmark."""
    docs = ensure_parallelism(read_documents(spark, data_dir))
    index = PhraseIndex.build(
        docs, resolve_output_dir(spark, output_dir, "phrase_index")
    )
    return contamination(
        index, read_benchmark(spark, data_dir), window=13, min_percent=5
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word passages that occur more than once in the corpus, and summarise the result per document."""
    return remove_repeated_words(read_documents(spark, data_dir), window=35).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, returning a count for each of ``STRONG_KINDS`` and a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(ensure_parallelism(read_documents(spark, data_dir))).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked ``held_out`` is excluded from training."""
    docs = ensure_parallelism(read_documents(spark, data_dir))
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = fit_language_model(docs.filter(~is_held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text`` and, for language identification, ``lang``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the evaluation items that must not leak into the training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 4096 tokens, with a checksum of each piece's token ids."""
    pieces = split_into_pieces(
        docs,
        tokenizer_file("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
        capacity=4096,
    )
    return pack_pieces(_with_checksum(pieces), capacity=4096)


def _with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids_crc32", crc32("ids")).drop("ids")
