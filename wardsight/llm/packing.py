"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    transform,
)

from wardsight.llm.frames import select_id_and_bytes, column_type
from wardsight.llm.packing_plan import Placement, plan_packing
from wardsight.llm.ragged import ranges
from wardsight.llm.strings import slice_batches
from wardsight.llm.tokens import SLICE_BYTES, TokenIds, broadcast_encoder
from wardsight.runtime import checkpoint_df, collect_small, create_literal_df

RANK_BUCKETS = 1 << 14
"""Target bucket count for ranking pieces within each length. A bucket holds about ``1 / RANK_BUCKETS`` of all pieces."""

_MAX_BUCKET_SKEW = 4


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id, piece, start, length`` and ``ids``, encoded as little-endian unsigned 32-bit integers. Null or
    empty text yields one piece containing only ``end_id``. Every row is treated as a document, even if its id is null
    or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES, "text"):
            token_ids, offsets = get_encoder().encode(batch["text"]).ended_with(end_id)
            piece_counts = -(-np.diff(offsets) // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = ranges(0, piece_counts)
            pieces = TokenIds(
                token_ids,
                np.append(
                    offsets[row_indices] + piece_indices * capacity, len(token_ids)
                ),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(pieces.offsets),
                    "ids": pieces.to_binary(),
                }
            )

    texts = select_id_and_bytes(docs, id_col, text_col)
    return texts.mapInArrow(
        split_batches,
        f"doc_id {column_type(texts, 'doc_id')}, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, num_groups: int = 256
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, using as few sequences as the planner can.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are passed through,
    except existing ``sequence_id`` and ``offset`` columns, which are overwritten. The whole corpus is solved as one
    bin packing problem (see ``plan_packing``), but only the length histogram is collected to the driver: each piece's
    placement follows from its rank among pieces of the same length. Ties are broken by content, so the result is
    independent of partitioning, unless an id is so heavily duplicated that its pieces must be spread across tasks.
    """
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset").select(
        "length", struct("*").alias("row")
    )
    rows = checkpoint_df(rows.withColumn("serial", monotonically_increasing_id()))
    histogram = dict(
        collect_small(rows.groupBy("length").count(), "different lengths", capacity)
    )
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    schema = ", ".join(f"{field} long" for field in Placement._fields)
    plan = create_literal_df(
        spark, plan_packing(histogram, capacity, num_groups), schema
    )
    return (
        _rank_within_length(_assign_rank_buckets(rows, histogram))
        .join(broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < first_rank + pieces")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces per sequence, keeping ``pieces`` metadata for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _assign_rank_buckets(rows: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Hash the pieces of each length into buckets by id, salting skewed buckets with the row's serial number.

    The number of buckets is less than ``3 * RANK_BUCKETS``, plus one per length.
    """
    rows_per_bucket = max(sum(histogram.values()) / RANK_BUCKETS, 16)
    bucket_counts = [
        (length, math.ceil(count / rows_per_bucket))
        for length, count in histogram.items()
    ]
    rows = rows.join(
        broadcast(
            create_literal_df(
                rows.sparkSession, bucket_counts, "length long, cells long"
            )
        ),
        "length",
    )
    rows = rows.withColumn("cell", expr("pmod(xxhash64(row.doc_id, row.piece), cells)"))
    salt_counts = rows.groupBy("length", "cell").agg(
        ceil(F.count("*") / rows_per_bucket).alias("shares")
    )
    skewed_buckets = broadcast(salt_counts.filter(col("shares") > _MAX_BUCKET_SKEW))
    return rows.join(skewed_buckets, ["length", "cell"], "left").selectExpr(
        "length", "cell + cells * pmod(xxhash64(serial), nvl(shares, 1)) AS cell", "row"
    )


def _rank_within_length(rows: DataFrame) -> DataFrame:
    """Assign a zero-based rank to the pieces of each length, ordered by bucket and then by content."""
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("cell")
    ) - col("count")
    bucket_offsets = (
        rows.groupBy("length", "cell")
        .count()
        .select("length", "cell", preceding_count.alias("before"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "cell").orderBy("row")
    )
    rows = rows.withColumn("place", rank_in_bucket).join(
        broadcast(bucket_offsets), ["length", "cell"]
    )
    return rows.selectExpr("length", "before + place - 1 AS rank", "row")
