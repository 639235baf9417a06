"""Store a corpus as one stream of token ids in compressed binary files, with an index for random access.

    <path>/ids/*.bin    one file per shard: fixed-size chunks of ids, stored as byte or bit planes (see ``planes``)
    <path>/chunks/      Parquet: each chunk's file, byte offset and token offset, and the documents that start in it
    <path>/shards/      Parquet: each shard's start offset in the full stream; written last

Each task attempt writes its own file, and only files listed in the index that Spark commits are read. A failed or
speculative attempt can therefore leave an orphaned file, but cannot corrupt the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardsight.llm.frames import select_id_and_bytes, shuffle_partitions, column_type
from wardsight.llm.planes import compress_chunk, read_chunk
from wardsight.llm.ragged import lengths_to_offsets
from wardsight.llm.strings import slice_batches
from wardsight.llm.tokens import SLICE_BYTES, TokenIds, broadcast_encoder
from wardsight.runtime import broadcast_if_small
from wardsight.sources.folders import StoragePath
from wardsight.sources.tables import write_table

_CHUNKS_PER_READ = 8


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    chunk_ids: int = 1 << 16,
    plane_bits: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the token ids in ascending document id order.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. ``path`` must not already exist, and must be on storage
    that both Spark and PyArrow can access from every executor: a shared mount, HDFS, S3, GCS or Azure.

    A null or empty text produces only ``end_id``, and a long text may span multiple chunks. Every row is written:
    null ids sort first, and rows with the same id are ordered by text hash. Other columns are ignored. Empty input
    produces an empty corpus.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1:
        raise ValueError("plane_bits must be 1 or 8, and chunk_ids positive")
    spark = docs.sparkSession
    texts_df = select_id_and_bytes(docs, id_col, text_col)
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    ids_uri = _ids_folder(spark, path)
    index_schema = StructType.fromDDL(
        "shard int, chunk long, file string, byte_offset long, first_id long, n_ids int, "
        f"documents array<struct<doc_id: {column_type(texts_df, 'doc_id')}, start: long, n_tokens: long>>"
    )
    arrow_schema = to_arrow_schema(index_schema)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, SLICE_BYTES, "text")
        encoded_batches = (
            (
                batch["doc_id"].to_pylist(),
                get_encoder().encode(batch["text"]).ended_with(end_id),
            )
            for batch in slices
        )
        chunks = _blocks(encoded_batches, chunk_ids)
        if (first_chunk := next(chunks, None)) is None:
            return
        task, (fs, root) = TaskContext.get(), FileSystem.from_uri(ids_uri)
        file_name = f"{task.partitionId():05d}-{task.taskAttemptId()}.bin"
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{file_name}") as sink:
            for chunk_index, (ids, documents) in enumerate(
                chain([first_chunk], chunks)
            ):
                entry = (
                    task.partitionId(),
                    chunk_index,
                    file_name,
                    sink.tell(),
                    chunk_index * chunk_ids,
                    len(ids),
                    documents,
                )
                sink.write(compress_chunk(ids, plane_bits))
                yield pa.record_batch([[value] for value in entry], schema=arrow_schema)

    # Break ties by input partition id: it lets rows with the same id and text span shards, and is stable on retry.
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    sorted_df = (
        texts_df.withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    chunks_df = write_table(
        sorted_df.mapInArrow(write_shard, index_schema), f"{path}/chunks"
    )
    shards_df = chunks_df.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    shard_start = F.sum("shard_ids").over(Window.orderBy("shard")) - col("shard_ids")
    shards_df.withColumn("shard_start", shard_start).write.parquet(f"{path}/shards")


def read_token_files(
    spark: SparkSession, path: str, first_id: int = 0, last_id: int | None = None
) -> DataFrame:
    """Read the documents that start at a token offset from ``first_id`` to ``last_id`` inclusive; by default, all.

    Returns ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens`` and ``ids``, as
    little-endian unsigned 32-bit integers. Only chunks containing these documents are read, and their checksums are
    verified.
    """
    ids_uri = _ids_folder(spark, path)
    shards_df = broadcast_if_small(spark.read.parquet(f"{path}/shards"))
    last_id = np.iinfo(np.int64).max if last_id is None else last_id
    docs_in_range = F.filter(
        "documents",
        lambda doc: (col("shard_start") + doc["start"]).between(first_id, last_id),
    )
    chunks_df = (
        spark.read.parquet(f"{path}/chunks")
        .join(shards_df, "shard")
        .withColumn("documents", docs_in_range)
    )
    output_schema = StructType(
        list(chunks_df.schema["documents"].dataType.elementType)
    ).add("ids", "binary")
    arrow_schema = to_arrow_schema(output_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(ids_uri)
        entries = (
            batch[row : row + 1].to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        )
        for file_name, file_entries in groupby(entries, itemgetter("file")):
            with fs.open_input_file(f"{root}/{file_name}") as source:
                yield from (
                    pa.record_batch(columns, schema=arrow_schema)
                    for columns in _decode_documents(source, file_entries)
                )

    partitioned_df = chunks_df.where(F.size("documents") > 0).repartition(
        shuffle_partitions(spark), "shard", floor(col("chunk") / _CHUNKS_PER_READ)
    )
    return partitioned_df.sortWithinPartitions("shard", "chunk").mapInArrow(
        read_partition, output_schema
    )


def _ids_folder(spark: SparkSession, path: str) -> str:
    return re.sub("^s3a:", "s3:", StoragePath(spark, f"{path}/ids").uri())


def _blocks(
    encoded_batches: Iterable[tuple[list, TokenIds]], size: int
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Yield chunks of ``size`` token ids, each with ``(doc_id, start, n_tokens)`` for the documents starting in it."""
    buffer = np.zeros(0, np.uint32)
    docs_by_chunk = {}
    chunk_index = 0
    for doc_ids, (ids, offsets) in encoded_batches:
        starts = chunk_index * size + len(buffer) + offsets[:-1]
        for doc_id, start, length in zip(
            doc_ids, starts.tolist(), np.diff(offsets).tolist()
        ):
            docs_by_chunk.setdefault(start // size, []).append((doc_id, start, length))
        buffer = np.concatenate([buffer, ids])
        while len(buffer) >= size:
            yield buffer[:size], docs_by_chunk.pop(chunk_index, [])
            buffer = buffer[size:]
            chunk_index = chunk_index + 1
    if len(buffer):
        yield buffer, docs_by_chunk.pop(chunk_index, [])


def _decode_documents(source: pa.NativeFile, entries: Iterable[dict]) -> Iterator[list]:
    """Yield the output columns for index entries in file order. A chunk shared by two entries is decoded only once."""
    buffer, buffer_start = np.zeros(0, np.uint32), 0
    for entry in entries:
        doc_ids, starts, lengths = map(
            list, zip(*(document.values() for document in entry["documents"]))
        )
        start, end = starts[0], starts[-1] + lengths[-1]
        if start >= buffer_start + len(buffer):
            source.seek(entry["byte_offset"])
            buffer = buffer[:0]
            buffer_start = entry["first_id"]
        parts = [buffer]
        remaining = end - buffer_start - len(buffer)
        while remaining > 0:
            parts.append(read_chunk(source))
            remaining -= len(parts[-1])
        buffer = np.concatenate(parts)
        token_ids = TokenIds(
            buffer[start - buffer_start : end - buffer_start],
            lengths_to_offsets(lengths),
        )
        buffer = buffer[end - buffer_start :]
        buffer_start = end
        yield [
            doc_ids,
            np.array(starts) + entry["shard_start"],
            lengths,
            token_ids.to_binary(),
        ]
