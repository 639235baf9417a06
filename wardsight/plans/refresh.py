"""Incremental refresh of a stored admission matrix from batches (deliveries) of lab and culture results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, xxhash64

from wardsight.functions.columns import require_columns, select_columns
from wardsight.operators import cohort
from wardsight.operators.cultures import build_resistance_target
from wardsight.operators.labs import (
    aggregate_first_and_peak,
    pivot_lab_features,
    merge_first_and_peak,
    get_panel_labs,
    filter_panel_results,
)
from wardsight.runtime import (
    broadcast_if_small,
    collect_small,
    run_concurrently,
    resolve_output_dir,
)
from wardsight.sources.resumable import KeyedTable, StepLog
from wardsight.sources.tables import Tables, read_folders

_LAB_DIGEST_SCHEMA = (
    "hadm_id long, feature string, first_charttime timestamp_ntz, first_valuenum double, max_valuenum double, "
    "delivery int"
)
_CULTURE_DIGEST_SCHEMA = "hadm_id long, org_name string, spec_type_desc string, interpretation string, delivery int"
_MAX_BROADCAST_IDS = 2_000_000


class MatrixStore:
    """A stored admission matrix that applies numbered deliveries idempotently and in any order.

    Each delivery is first pre-aggregated into a digest of the data that the matrix needs. The affected admissions are
    then rebuilt from all digests so far and upserted, so old raw events are never reread and all other rows are
    unchanged. ``tables`` provides the patients, the admissions, the lab dictionary and the lab panel.

    A delivery is identified by its number, row count and row checksum. One that is redelivered with different rows
    is merged again, which is safe because duplicate results cannot change the matrix.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: cohort.SourceTables):
        self._spark = spark
        self._tables = tables
        self._labs = get_panel_labs(tables["lab_panel"])
        self._digests = StepLog(spark, f"{folder}/digests")
        self._matrix = KeyedTable(
            spark, f"{folder}/matrix", self._changed_rows([]).schema, ["hadm_id"]
        )

    def applied(self) -> list[int]:
        """Return the sorted numbers of the deliveries merged into the matrix."""
        return sorted({int(step.split("_")[1]) for step in self._matrix.applied()})

    def apply(self, delivery: int, labevents: DataFrame, cultures: DataFrame) -> None:
        """Merge one delivery, after completing any left by an interrupted run. Reapplying a delivery is a no-op."""
        step = f"delivery_{delivery}_{_fingerprint(labevents, cultures)}"
        self._digests.run(
            step, partial(self._write_digest, delivery, labevents, cultures)
        )
        digest_paths = []
        for step, digest_path in self._digests.finished().items():
            digest_paths.append(digest_path)
            if not self._matrix.holds(step):
                self._matrix.upsert(step, self._changed_rows(digest_paths))

    def read(self) -> DataFrame:
        """Return the flat matrix of all deliveries so far, with each admission's ``last_delivery``."""
        return self._matrix.read()

    def _write_digest(
        self, delivery: int, labevents: DataFrame, cultures: DataFrame, folder: str
    ) -> None:
        lab_digest = aggregate_first_and_peak(
            filter_panel_results(
                labevents, self._tables["d_labitems"], self._tables["lab_panel"]
            )
        )
        culture_digest = cultures.select(
            "hadm_id", "org_name", "spec_type_desc", "interpretation"
        ).distinct()

        def write_parquet(name: str, df: DataFrame) -> None:
            df.filter("hadm_id IS NOT NULL").withColumn(
                "delivery", lit(delivery)
            ).write.parquet(f"{folder}/{name}")

        run_concurrently(
            self._spark,
            partial(write_parquet, "labs", lab_digest),
            partial(write_parquet, "cultures", culture_digest),
        )

    def _changed_rows(self, digest_paths: list[str]) -> DataFrame:
        """Rebuild the matrix rows of the admissions that appear in the last digest in ``digest_paths``."""
        labs, cultures, admissions = (
            *self._read_digests(digest_paths),
            self._tables["admissions"],
        )
        if len(digest_paths) > 1:
            # A typical delivery affects few admissions, so a broadcast semi join filters the history without a shuffle.
            new_labs, new_cultures = self._read_digests(digest_paths[-1:])
            affected_ids = (
                new_labs.select("hadm_id")
                .union(new_cultures.select("hadm_id"))
                .distinct()
            )
            affected_ids = broadcast_if_small(affected_ids, _MAX_BROADCAST_IDS)
            labs, cultures, admissions = (
                df.join(affected_ids, "hadm_id", "left_semi")
                for df in (labs, cultures, admissions)
            )
        demographics = cohort.build_demographics(admissions, self._tables["patients"])
        lab_features = pivot_lab_features(merge_first_and_peak(labs), self._labs)
        deliveries = labs.select("hadm_id", "delivery").union(
            cultures.select("hadm_id", "delivery")
        )
        last_deliveries = deliveries.groupBy("hadm_id").agg(
            F.max("delivery").alias("last_delivery")
        )
        matrix = cohort.join_matrix(
            demographics, lab_features, build_resistance_target(cultures)
        )
        return select_columns(
            matrix.join(last_deliveries, "hadm_id"), [*matrix.columns, "last_delivery"]
        )

    def _read_digests(self, digest_paths: list[str]) -> tuple[DataFrame, DataFrame]:
        return (
            read_folders(
                self._spark,
                [f"{path}/labs" for path in digest_paths],
                _LAB_DIGEST_SCHEMA,
            ),
            read_folders(
                self._spark,
                [f"{path}/cultures" for path in digest_paths],
                _CULTURE_DIGEST_SCHEMA,
            ),
        )


def admission_matrix_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh a stored admission matrix, with one delivery per calendar year of ``storetime``.

    Undated results form delivery 0. When rerun on the same ``output_dir``, the job merges the years that are new or
    have changed, and only checksums the others. ``MatrixStore.apply`` accepts deliveries of any other size, such as
    nightly batches, without rereading earlier raw events.
    """
    tables = Tables(spark, data_dir)
    labevents = tables["labevents"]
    cultures = tables["microbiologyevents"]
    for name in ("labevents", "microbiologyevents"):
        require_columns(tables[name], ["storetime"], name)
    year = coalesce(F.year("storetime"), lit(0))
    years = collect_small(
        labevents.select(year).union(cultures.select(year)).distinct(), "delivery years"
    )
    store = MatrixStore(
        spark, resolve_output_dir(spark, output_dir, "admission_matrix_refresh"), tables
    )
    for (delivery,) in sorted(years):
        store.apply(
            delivery,
            labevents.filter(_storetime_in_year(delivery)),
            cultures.filter(_storetime_in_year(delivery)),
        )
    return cohort.pack_labs(store.read())


def _fingerprint(labevents: DataFrame, cultures: DataFrame) -> str:
    """Return a fingerprint made of the row count and an order-independent checksum."""
    hashes = labevents.select(xxhash64("*").alias("hash")).union(
        cultures.select(xxhash64("*"))
    )
    row_count, checksum = hashes.agg(
        count("*"), F.sum(col("hash").cast("decimal(28)"))
    ).first()
    return f"{row_count}_{int(checksum or 0) % 2**64:016x}"


def _storetime_in_year(year: int) -> Column:
    """Build a range predicate on ``storetime``; unlike ``year(storetime)``, it lets the scan skip other years' files."""
    if year == 0:
        return col("storetime").isNull()
    start, end = (
        f"make_timestamp_ntz({boundary_year}, 1, 1, 0, 0, 0)"
        for boundary_year in (year, year + 1)
    )
    return expr(f"storetime >= {start} AND storetime < {end}")
