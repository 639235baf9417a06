"""Detect benchmark contamination in training documents using phrase search over a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from wardsight.llm.frames import filter_by_keys, row_key
from wardsight.llm.phrase_index import PhraseIndex
from wardsight.runtime import resolve_output_dir


def contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's overlap with a benchmark of ``item_id, text`` rows.

    Each n-gram of ``window`` words in an item is searched as a phrase; shorter items are searched whole. ``slop``
    allows up to that many inserted words per match. Every word within a matched span counts as a hit.

    Returns one row per indexed row: ``doc_id, n_words, n_hit``, the sorted matching ``item_ids``, and
    ``contaminated``, which is true if there are hits and they cover at least ``min_percent`` of the document's words.

    Null text is treated as empty in both inputs, and long text is not truncated. Documents with null or duplicate ids
    are evaluated per row. Duplicate items count once, and items with a null id contribute hits but are omitted from
    ``item_ids``. Other columns are ignored. An empty benchmark produces no hits, and an empty index produces no rows.
    """
    matches = index.search(benchmark, window, slop, id_col="item_id")
    preceding_matches = (
        Window.partitionBy("row")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_matches)), lit(0)
    )
    hits = (
        matches.withColumn("fresh", new_hit_count)
        .groupBy("row")
        .agg(
            F.sum("fresh").alias("hit"),
            sort_array(collect_set("query_id")).alias("items"),
        )
    )
    return (
        index.documents()
        .join(hits, "row", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("hit", lit(0)).alias("n_hit"),
            coalesce("items", array()).alias("item_ids"),
            coalesce(
                100 * col("hit") >= min_percent * col("n_words"), lit(False)
            ).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows flagged by ``contamination``, preserving all columns. The phrase index is written to shared storage."""
    key = row_key(id_col, text_col)
    keyed_docs = docs.select(key.alias("doc_id"), col(text_col).alias("text"))
    index = PhraseIndex.build(
        keyed_docs, resolve_output_dir(docs.sparkSession, None, "phrase_index")
    )
    contaminated_docs = contamination(index, benchmark, window, min_percent).filter(
        "contaminated"
    )
    return filter_by_keys(
        docs, key, contaminated_docs.select("doc_id").distinct(), "left_anti"
    )
