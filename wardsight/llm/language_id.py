"""Language identification by logistic regression on TF-IDF character n-grams, with calibrated scores."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from wardsight.llm.ftrl import FtrlOptimiser, SparseRows, fit_temperature, softmax
from wardsight.llm.ragged import to_list_array
from wardsight.llm.strings import ROW_BYTES, slice_batches
from wardsight.runtime import checkpoint_df, collect_small, create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SLICE_BYTES = 1 << 16
_MAX_FEATURE_BITS = 32 - (_SLICE_BYTES // ROW_BYTES).bit_length()
_ROWS_PER_PARTITION = 1_000
_CALIBRATION_FOLDS = 10
_NON_LETTER_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


@dataclass(frozen=True)
class CharacterNgrams:
    """Hashing vectoriser that maps all n-grams of 1 to ``longest`` characters to ``2**bits`` features.

    Texts are lower-cased and padded with spaces, and non-letter ASCII characters are replaced with spaces.
    """

    longest: int = 3
    bits: int = 18

    def __post_init__(self):
        if self.longest < 2 or not 0 < self.bits <= _MAX_FEATURE_BITS:
            raise ValueError(
                f"Expected n-grams of up to 2 or more characters, and at most {_MAX_FEATURE_BITS} bits"
            )

    def counts(self, texts: pa.Array) -> SparseRows:
        """Count the occurrences of each feature per text in a batch slice of binary texts."""
        pad = " " * (self.longest - 1)
        cleaned = (
            (text or b"").translate(_NON_LETTER_TO_SPACE) for text in texts.to_pylist()
        )
        strings = [pad + text.decode(errors="replace").lower() for text in cleaned]
        code_points = np.frombuffer(
            "".join([*strings, pad]).encode("utf-32-le"), np.uint32
        )
        row_keys = np.arange(len(strings) + 1, dtype=np.uint32) << self.bits
        char_row_keys = np.repeat(row_keys[:-1], [len(string) for string in strings])
        chunk_size = 2 * _SLICE_BYTES
        keys, counts = self._count_keys(char_row_keys[:chunk_size], code_points)
        for start in range(chunk_size, len(char_row_keys), chunk_size):
            chunk_keys, chunk_counts = self._count_keys(
                char_row_keys[start : start + chunk_size], code_points[start:]
            )
            keys, inverse = np.unique(
                np.concatenate([keys, chunk_keys]), return_inverse=True
            )
            counts = np.bincount(inverse, np.concatenate([counts, chunk_counts]))
        return SparseRows(
            np.searchsorted(keys, row_keys),
            (keys & (1 << self.bits) - 1).view(np.int32),
            counts,
        )

    def tf_idf(self, texts: pa.Array, idf: np.ndarray) -> SparseRows:
        """Compute L2-normalised TF-IDF vectors with sublinear term frequencies."""
        offsets, features, counts = self.counts(texts)
        values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
        norms = np.sqrt(np.add.reduceat(values**2, offsets[:-1]))
        return SparseRows(
            offsets, features, values / np.repeat(norms, np.diff(offsets))
        )

    def _count_keys(
        self, row_keys: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count n-grams by ``row | feature`` key, for those starting in the first ``len(row_keys)`` code points."""
        hashes = np.ones(len(row_keys), np.uint32)
        keys = np.empty((self.longest, len(row_keys)), np.uint32)
        for offset in range(self.longest):
            hashes = (
                hashes ^ code_points[offset : offset + len(row_keys)]
            ) * np.uint32(0x9E3779B1)
            np.bitwise_or(row_keys, hashes >> 32 - self.bits, out=keys[offset])
        return np.unique(keys, return_counts=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size is dominated by ``weights``: four bytes per feature and language."""

    languages: tuple[str, ...]
    ngrams: CharacterNgrams
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def prediction(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and its calibrated probability ``score``, based only on the full text.

        A text that is null or has no letters gets ``und`` with score 0. Ties are broken by language name.
        """
        broadcast_model = spark.sparkContext.broadcast((self.idf, self.weights))
        ngrams = self.ngrams
        temperature = self.temperature
        labels = pa.array([*self.languages, UNDETERMINED])

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            idf, weights = broadcast_model.value
            batches = slice_batches(
                [pa.record_batch({"text": texts})], _SLICE_BYTES, "text"
            )
            logits = np.concatenate(
                [ngrams.tf_idf(batch["text"], idf).logits(weights) for batch in batches]
            )
            is_valid = has_letter.to_numpy(zero_copy_only=False)
            label_indices = np.where(is_valid, logits.argmax(axis=1), len(labels) - 1)
            scores = softmax(logits / temperature).max(axis=1) * is_valid
            return pa.StructArray.from_arrays(
                [labels.take(label_indices), pa.array(scores)], ["lang_pred", "score"]
            )

        return predict(text.cast("binary"), _has_letter(text))

    def identify(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id, lang_pred, score`` for every row, regardless of its id and other columns."""
        prediction = self.prediction(docs.sparkSession, col(text_col))
        return docs.select(
            col(id_col).alias("doc_id"), prediction.alias("found")
        ).select("doc_id", "found.*")

    def keep_recognised(
        self, docs: DataFrame, min_score: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, which should be positive. All columns are preserved."""
        return docs.filter(
            self.prediction(docs.sparkSession, col(text_col))["score"] >= min_score
        )


def fit_language_model(
    labelled_df: DataFrame,
    rows_per_language: int = 3_000,
    ngrams: CharacterNgrams = CharacterNgrams(),
    optimiser: FtrlOptimiser = FtrlOptimiser(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a language classifier on labelled texts.

    Document frequencies are computed over all labelled texts. A deterministic sample of at most ``rows_per_language``
    full texts per language is split 90/10 to fit the weights and calibrate the temperature. Ids are used only for
    sampling, so they may be null or duplicated; duplicate rows are counted each time.

    Rows with no label or no letters are excluded from training, and other columns are ignored. If no rows remain, the
    model has the single language ``und`` and predicts it with score 1 for every text that contains a letter.
    """
    text = col(text_col)
    language = col(label_col).cast("string")
    valid_df = labelled_df.filter(language.isNotNull() & _has_letter(text)).select(
        language.alias("language"),
        text.cast("binary").alias("text"),
        xxhash64(id_col, text).alias("draw"),
    )
    counts = dict(
        sorted(
            collect_small(
                valid_df.groupBy("language").count(), "languages", MAX_LANGUAGES
            )
        )
    )
    doc_frequencies = _document_frequencies(valid_df.select("text"), ngrams)
    idf = (1 + np.log((1 + sum(counts.values())) / (1 + doc_frequencies))).astype(
        np.float32
    )
    if len(counts) < 2:
        return LanguageModel(
            tuple(counts) or (UNDETERMINED,),
            ngrams,
            idf,
            np.zeros((len(idf), 1), np.float32),
            1.0,
        )

    sample_size = sum(min(count, rows_per_language) for count in counts.values())
    n_partitions = min(math.ceil(sample_size / _ROWS_PER_PARTITION), rows_per_language)
    examples = checkpoint_df(
        _build_examples(
            _stratified_sample(valid_df, counts, rows_per_language, n_partitions),
            ngrams,
            idf,
        )
    )
    weights = optimiser.fit(
        examples.filter("NOT calibrates"), len(idf), len(counts), n_partitions
    )
    return LanguageModel(
        tuple(counts),
        ngrams,
        idf,
        weights,
        fit_temperature(examples.filter("calibrates"), weights),
    )


def _has_letter(text: Column) -> Column:
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def _document_frequencies(texts: DataFrame, ngrams: CharacterNgrams) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(1 << ngrams.bits, np.int64)
        for batch in slice_batches(batches, _SLICE_BYTES, "text"):
            np.add.at(doc_counts, ngrams.counts(batch["text"]).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "docs": doc_counts[doc_counts > 0]}
        )

    totals = (
        texts.mapInArrow(count_documents, "feature long, docs long")
        .groupBy("feature")
        .sum("docs")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), 1 << ngrams.bits)


def _stratified_sample(
    df: DataFrame, counts: dict[str, int], rows_per_language: int, n_partitions: int
) -> DataFrame:
    """Distribute a capped sample of each language over ``n_partitions``, each in deterministic pseudo-random order."""
    rates = [
        (language, label, rows_per_language / count)
        for label, (language, count) in enumerate(counts.items())
    ]
    rates_df = create_literal_df(
        df.sparkSession, rates, "language string, label int, share double"
    )
    sampled = df.join(broadcast(rates_df), "language").filter(
        shiftrightunsigned("draw", 11) / 2**53 < col("share")
    )
    partitioned = sampled.withColumn(
        "part", pmod("draw", lit(n_partitions)).cast("int")
    ).repartitionById(n_partitions, "part")
    row_number = F.row_number().over(
        Window.partitionBy("part", "language").orderBy("draw")
    )
    capped = partitioned.withColumn("place", row_number).filter(
        col("place") <= rows_per_language // n_partitions
    )
    is_calibration = (col("place") % _CALIBRATION_FOLDS == 0).alias("calibrates")
    return capped.sortWithinPartitions(xxhash64("draw"), "label").select(
        "label", is_calibration, "text"
    )


def _build_examples(
    sample: DataFrame, ngrams: CharacterNgrams, idf: np.ndarray
) -> DataFrame:
    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES, "text"):
            offsets, features, values = ngrams.tf_idf(batch["text"], idf)
            with_features = batch.drop_columns("text").append_column(
                "features", to_list_array(offsets, features)
            )
            yield with_features.append_column("values", to_list_array(offsets, values))

    return sample.mapInArrow(
        featurise,
        "label int, calibrates boolean, features array<int>, values array<float>",
    )
