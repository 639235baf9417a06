"""Resumable job outputs: a commit log of completed steps, and a keyed Parquet table with upserts built on it."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import IntegerType, StructField, StructType

from wardsight.sources.folders import StoragePath
from wardsight.sources.tables import read_folders

_SNAPSHOT_PREFIX = "snapshot-"
_VERSION = "_version"


class StepLog:
    """A commit log of a job's completed steps, stored in its output directory. Supports only one writer at a time.

    Each attempt at a step writes to its own directory and then commits by creating an empty marker file. An
    interrupted step is therefore either fully committed or invisible, even on an object store, and nothing
    is ever overwritten, renamed or deleted. The markers are listed once, when the log is opened.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        attempts = [
            marker.partition(".")[2]
            for marker in StoragePath(spark, f"{folder}/_finished").names()
        ]
        self._finished = {
            attempt.rpartition(".")[0]: f"{folder}/{attempt}" for attempt in attempts
        }

    def finished(self) -> Mapping[str, str]:
        """Return a mapping of completed step names to their output directories, oldest first."""
        return MappingProxyType(self._finished)

    def run(self, step: str, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` with a new path unless the step has completed, and return the step's output directory."""
        if step not in self._finished:
            attempt = f"{step}.{uuid.uuid4().hex[:8]}"
            write_fn(f"{self._folder}/{attempt}")
            StoragePath(
                self._spark,
                f"{self._folder}/_finished/{len(self._finished):09d}.{attempt}",
            ).create_empty()
            self._finished[step] = f"{self._folder}/{attempt}"
        return self._finished[step]


class KeyedTable:
    """A merge-on-read Parquet table that applies each named upsert exactly once.

    An upsert writes only the changed rows, and reads deduplicate to the latest row per key. After
    ``compact_after`` upserts the table is compacted into a snapshot, which bounds the versions read per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        self._spark = spark
        self._log = StepLog(spark, folder)
        self._schema = schema
        self._keys = list(keys)
        self._compact_after = compact_after

    def applied(self) -> list[str]:
        """Return the names of the applied upserts, oldest first."""
        return [
            name
            for name in self._log.finished()
            if not name.startswith(_SNAPSHOT_PREFIX)
        ]

    def holds(self, name: str) -> bool:
        """Return whether the named upsert has been applied."""
        return name in self._log.finished()

    def superseded(self) -> list[str]:
        """Return the directories superseded by a snapshot. They can be deleted once no reader is using them."""
        live_folders = self._live_folders()
        return [
            folder
            for folder in self._log.finished().values()
            if folder not in live_folders
        ]

    def upsert(self, name: str, changes_df: DataFrame) -> None:
        """Upsert ``changes_df``, which must have one row per key. The write is skipped if ``name`` was already applied."""
        self._write(name, changes_df)
        if len(self._live_folders()) > self._compact_after:
            self._write(_SNAPSHOT_PREFIX + name, self.read())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        folders = self._live_folders()
        df = read_folders(
            self._spark,
            folders,
            StructType([*self._schema, StructField(_VERSION, IntegerType())]),
        )
        if len(folders) > 1:
            dedup_window = Window.partitionBy(*self._keys).orderBy(desc(_VERSION))
            df = df.withColumn(_VERSION, row_number().over(dedup_window)).filter(
                col(_VERSION) == 1
            )
        return df.drop(_VERSION)

    def _write(self, name: str, df: DataFrame) -> None:
        self._log.run(
            name, df.withColumn(_VERSION, lit(len(self._log.finished()))).write.parquet
        )

    def _live_folders(self) -> list[str]:
        """Return the directories of the latest snapshot and all later upserts, newest first."""
        live_folders = []
        for name, folder in reversed(self._log.finished().items()):
            live_folders.append(folder)
            if name.startswith(_SNAPSHOT_PREFIX):
                break
        return live_folders
