"""Cluster near-duplicate documents using DartMinHash signatures of their word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
    to_json,
)

from wardsight.llm.components import connected_components
from wardsight.llm.darts import WeightedSets, dart_signatures
from wardsight.llm.frames import (
    NUM_SALTS,
    filter_by_keys,
    select_id_and_bytes,
    unique_column_name,
    with_group_aggregates,
    join_skewed_lookup,
)
from wardsight.llm.ragged import to_list_array, lengths_to_offsets, ranges
from wardsight.llm.strings import (
    ROW_BYTES,
    WHITESPACE,
    Words,
    combine_hashes,
    slice_batches,
)
from wardsight.runtime import checkpoint_df

_SLICE_BYTES = 1 << 19
_ROW_BITS = np.uint64((_SLICE_BYTES // ROW_BYTES - 1).bit_length())
_HASH_BITS = np.uint64(64) - _ROW_BITS
_ROWS_PER_SALT = 1024
_PARITY_BITS = 1024
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold, shingling and LSH banding parameters for near-duplicate detection.

    Each text is represented as a multiset of shingles: n-grams of ``shingle_words`` words, split on whitespace, with
    ASCII letters lowercased. A shorter text is a single shingle. Two texts match if their weighted Jaccard similarity
    is at least ``threshold``. The default banding misses one pair in 500,000 at the threshold, and almost none above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 4

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError(
                "Expected a threshold above 0 and up to 1, and positive sizes"
            )

    def shingles(self, texts: pa.Array) -> WeightedSets:
        """Return the hashed shingles of each text with their counts, sorted by text index and hash."""
        words, word_offsets = Words.split(texts, WHITESPACE, lower_case=True)
        word_counts = np.diff(word_offsets)
        padding = self.shingle_words - 1
        padded_offsets = lengths_to_offsets(word_counts + padding)
        padded_hashes = np.zeros(padded_offsets[-1] + padding, np.uint64)
        padded_hashes[ranges(padded_offsets[:-1], word_counts)] = words.hashes()
        hashes = combine_hashes(
            padded_hashes[shift : shift + padded_offsets[-1]]
            for shift in range(self.shingle_words)
        )
        shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
        row_keys = np.repeat(
            np.arange(len(texts), dtype=np.uint64) << _HASH_BITS, shingle_counts
        )
        keys, weights = np.unique(
            row_keys | hashes[ranges(padded_offsets[:-1], shingle_counts)] >> _ROW_BITS,
            return_counts=True,
        )
        return WeightedSets(
            (keys >> _HASH_BITS).view(np.int64), keys << _ROW_BITS, weights
        )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents into the connected components of the near-duplicate graph.

    Exact duplicates are collapsed first. The remaining documents are hashed into LSH buckets, one per signature band.
    Each is compared only with its bucket's most central member, which resolves nearly every bucket in linear time.
    Members of buckets that still span several clusters then go through an exact prefix filter, so no bucket is capped
    or expanded into all pairs. Every candidate pair is verified against the full texts.

    Returns ``doc_id``, ``class_id`` (the smallest id in the cluster) and ``keep`` (true for the document with that id).

    Null text is treated as empty, and texts without words match only their exact duplicates. Texts are never
    truncated. Ids must be integers. Rows that share an id are deduplicated, keeping the greatest text; a row with a
    null id gets a null ``class_id`` and is kept. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_bytes(docs, id_col, text_col)
    null_id_rows = texts.filter("doc_id IS NULL").select(lit(True).alias("keep"))
    return _assign_clusters(
        _deduplicate_by_id(texts, "doc_id", "text"), similarity
    ).unionByName(null_id_rows, allowMissingColumns=True)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row, with all input columns, for each document that ``cluster_near_duplicates`` keeps."""
    docs = _deduplicate_by_id(docs, id_col, text_col)
    duplicate_ids = (
        _assign_clusters(select_id_and_bytes(docs, id_col, text_col), similarity)
        .filter("NOT keep")
        .select("doc_id")
    )
    return filter_by_keys(docs, col(id_col), duplicate_ids, "left_anti")


def _deduplicate_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Keep one row per non-null id, and all null-id rows. If ids are already unique, only they are read and shuffled."""
    if docs.agg(count(id_col) == count_distinct(id_col)).first()[0]:
        return docs
    row_number_col = unique_column_name(docs, "place")
    has_id = col(id_col).isNotNull()
    id_window = Window.partitionBy(id_col).orderBy(desc(text_col), to_json(struct("*")))
    deduplicated = (
        docs.filter(has_id)
        .withColumn(row_number_col, row_number().over(id_window))
        .filter(col(row_number_col) == 1)
    )
    return deduplicated.drop(row_number_col).union(docs.filter(~has_id))


def _assign_clusters(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Assign a cluster to each row with a non-null id. Ids must be unique because they are used to salt every join."""
    texts = texts.filter("doc_id IS NOT NULL").withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    signatures = checkpoint_df(_compute_signatures(texts, similarity))
    signatures = with_group_aggregates(
        signatures, "digest", "doc_id", F.min("doc_id").alias("original")
    )
    signatures = checkpoint_df(
        signatures.selectExpr(
            "doc_id", "original", "if(doc_id = original, bands, NULL) AS bands"
        )
    )

    doc_buckets = signatures.select("doc_id", explode("bands").alias("bucket"))
    members = with_group_aggregates(
        doc_buckets, "bucket", "doc_id", count("*").alias("size"), having="size > 1"
    )
    # The document with the most band collisions is the closest to the common text that the others are variants of.
    members = checkpoint_df(
        members.withColumn(
            "centrality", F.sum("size").over(Window.partitionBy("doc_id"))
        )
    )
    candidate_texts = checkpoint_df(
        filter_by_keys(
            texts, col("doc_id"), members.select("doc_id").distinct(), "left_semi"
        )
    )
    components = _cluster_bucket_members(members, candidate_texts, similarity).toDF(
        "original", "root"
    )

    return join_skewed_lookup(
        signatures.drop("bands"), components, "original", "doc_id", "left"
    ).selectExpr(
        "doc_id", "nvl(root, original) AS class_id", "doc_id = class_id AS keep"
    )


def _cluster_bucket_members(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``(node, root)`` for the connected components of all near-duplicate pairs that share a bucket."""
    hub = F.max(struct("centrality", "doc_id"))["doc_id"].alias("hub")
    non_hub_members = checkpoint_df(
        with_group_aggregates(members, "bucket", "doc_id", hub).filter("doc_id != hub")
    )
    components = connected_components(
        _verify_candidate_pairs(
            non_hub_members.select("hub", "doc_id").distinct(), texts, similarity
        )
    )

    clustered = non_hub_members.filter("size > 2").join(
        components.toDF("doc_id", "root"), "doc_id", "left"
    )
    clustered = clustered.selectExpr(
        "bucket", "doc_id", "nvl(root, doc_id) AS class_id", "centrality"
    )
    spans_clusters = expr("min(class_id) != max(class_id) AS mixed")
    unresolved = (
        with_group_aggregates(
            clustered, "bucket", "doc_id", spans_clusters, having="mixed"
        )
        .drop("bucket", "mixed")
        .distinct()
    )
    shingled_docs = checkpoint_df(
        _with_weighted_shingles(unresolved.join(texts, "doc_id"), similarity)
    )
    if (
        shingled_docs.isEmpty()
        or (
            pairs := checkpoint_df(
                _prefix_candidates(shingled_docs, similarity.threshold)
            )
        ).isEmpty()
    ):
        return components
    return connected_components(
        components.union(_verify_candidate_pairs(pairs, texts, similarity))
    )


def _prefix_candidates(shingled_docs: DataFrame, threshold: float) -> DataFrame:
    """Return every cross-cluster pair that could meet the threshold, by prefix filtering (Xiao et al., PPJoin, 2008).

    With shingles ordered rarest first, the overlap of two documents is at most the weight remaining in either one at
    their first shared shingle. This gives an upper bound, ``reach``, on the size of a document first matched at that
    shingle. Boilerplate shared by many documents sorts last in all of them, so it only generates pairs among those
    that contain little else. Pairs whose parity bitmaps differ in more bits than the threshold allows are pruned
    inside the join (Sandes et al., 2020).
    """
    shingles = shingled_docs.select("*", inline("bag")).drop("bag", "parities")
    shared_shingles = with_group_aggregates(
        shingles, "shingle", "doc_id", count("*").alias("docs"), having="docs > 1"
    )
    remaining_weight = F.sum("weight").over(
        Window.partitionBy("doc_id").orderBy(desc("docs"), "shingle")
    )
    max_match_size = (
        remaining_weight * (1 + 1 / threshold) - col("total") + _ROUNDING_TOLERANCE
    )
    prefixes = shared_shingles.withColumn("reach", max_match_size).filter(
        col("reach") >= threshold * col("total")
    )
    prefixes = with_group_aggregates(
        checkpoint_df(
            prefixes.withColumn("can_be_smaller", expr("reach >= total")).drop(
                "weight", "docs"
            )
        ),
        "shingle",
        "doc_id",
        F.max(struct("centrality", "class_id"))["class_id"].alias("main_class"),
        least(ceil(count("*") / _ROWS_PER_SALT), lit(NUM_SALTS)).alias("salts"),
        expr("min(class_id) != max(class_id) AND any(can_be_smaller) AS promising"),
        having="promising",
    )
    doc_struct = struct("doc_id", "class_id", "total", "reach", "parities")
    prefixes = checkpoint_df(
        prefixes.join(shingled_docs.select("doc_id", "parities"), "doc_id").withColumn(
            "doc", doc_struct
        )
    )
    hamming_distance_sql = " + ".join(
        f"bit_count(a.parities[{i}] ^ b.parities[{i}])"
        for i in range(_PARITY_BITS // 64)
    )
    # A pair needs one document outside the shingle's main cluster and one that can be the smaller of the two.
    # The filter and join keys enforce this, so no other pairs are generated.
    left_df = prefixes.filter("class_id != main_class").selectExpr(
        "shingle",
        "explode(sequence(0L, salts - 1)) AS salt",
        "NOT can_be_smaller AS needs_smaller",
        "doc AS a",
    )
    right_df = prefixes.selectExpr(
        "shingle",
        "pmod(xxhash64(doc_id), salts) AS salt",
        "explode(if(can_be_smaller, array(false, true), array(false))) AS needs_smaller",
        "doc AS b",
    )
    return (
        left_df.join(right_df, ["shingle", "salt", "needs_smaller"])
        .filter(
            "a.class_id != b.class_id AND a.total <= b.reach AND b.total <= a.reach"
        )
        .filter(
            expr(hamming_distance_sql)
            <= expr("a.total + b.total") * ((1 - threshold) / (1 + threshold))
            + _ROUNDING_TOLERANCE
        )
        .select(
            least("a.doc_id", "b.doc_id").alias("first"),
            greatest("a.doc_id", "b.doc_id").alias("second"),
        )
        .distinct()
    )


def _compute_signatures(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute a 128-bit digest of each text and a hash of each LSH band of its signature."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_bands = similarity.bands
        rows_per_band = similarity.rows_per_band
        for batch in slice_batches(batches, _SLICE_BYTES, "text"):
            signatures = dart_signatures(
                similarity.shingles(batch["text"]),
                len(batch),
                num_bands * rows_per_band,
            )
            has_words = np.isfinite(signatures[:, 0])
            bands = (
                signatures[has_words]
                .view(np.uint64)
                .reshape(-1, num_bands, rows_per_band)
            )
            buckets = combine_hashes(
                [np.arange(num_bands, dtype=np.uint64), *np.moveaxis(bands, 2, 0)]
            )
            digests = [
                hashlib.sha256(text).digest()[:16] for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": digests,
                    "bands": to_list_array(
                        lengths_to_offsets(has_words * num_bands),
                        buckets.ravel().view(np.int64),
                    ),
                }
            )

    return texts.mapInArrow(
        hash_batches, "doc_id long, digest binary, bands array<long>"
    )


def _with_weighted_shingles(
    docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Replace the text column with weighted shingles, their total weight and a bitmap of weight parity per hash bin."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES, "text"):
            row_indices, hashes, weights = similarity.shingles(batch["text"])
            row_bounds = np.arange(len(batch) + 1)
            offsets = np.searchsorted(row_indices, row_bounds)
            shingles = pa.StructArray.from_arrays(
                [hashes.view(np.int64), weights], ["shingle", "weight"]
            )
            bins = (
                row_indices * _PARITY_BITS
                + (hashes >> _ROW_BITS).view(np.int64) % _PARITY_BITS
            )
            parities = np.packbits(
                np.bincount(bins[weights % 2 == 1], minlength=len(batch) * _PARITY_BITS)
                % 2
            )
            yield (
                batch.drop_columns("text")
                .append_column("total", np.diff(lengths_to_offsets(weights)[offsets]))
                .append_column("bag", to_list_array(offsets, shingles))
                .append_column(
                    "parities",
                    to_list_array(
                        row_bounds * (_PARITY_BITS // 64), parities.view(np.int64)
                    ),
                )
            )

    schema = (
        "doc_id long, class_id long, centrality long, "
        "total long, bag array<struct<shingle: long, weight: long>>, parities array<long>"
    )
    return docs.mapInArrow(shingle_batches, schema)


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep the id pairs whose weighted Jaccard similarity, computed on the full texts, meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES, "first_text", "second_text"):
            multisets = first, second = [
                similarity.shingles(batch[name])
                for name in ("first_text", "second_text")
            ]
            keys = (
                multiset.owners.view(np.uint64) << _HASH_BITS
                | multiset.elements >> _ROW_BITS
                for multiset in multisets
            )
            _, first_indices, second_indices = np.intersect1d(
                *keys, assume_unique=True, return_indices=True
            )
            min_weights = np.minimum(
                first.weights[first_indices], second.weights[second_indices]
            )
            intersection = np.bincount(
                first.owners[first_indices], min_weights, len(batch)
            )
            union = (
                sum(
                    np.bincount(multiset.owners, multiset.weights, len(batch))
                    for multiset in multisets
                )
                - intersection
            )
            yield batch.select(["first", "second"]).filter(
                intersection + _ROUNDING_TOLERANCE >= similarity.threshold * union
            )

    pairs = pairs.toDF("first", "second")
    for key_col, salt_col in (("first", "second"), ("second", "first")):
        pairs = join_skewed_lookup(
            pairs, texts.toDF(key_col, f"{key_col}_text"), key_col, salt_col
        )
    return pairs.mapInArrow(verify_batches, "first long, second long")
