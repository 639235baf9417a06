"""Exactly-once streaming sinks that store the output table and its checkpoint under one directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wardsight.sources.resumable import KeyedTable
from wardsight.sources.tables import read_folders


@dataclass(frozen=True)
class ResumableStream:
    """Writes a stream to ``<folder>/table``, resuming from the checkpoint in ``folder`` if one exists.

    By default, the query stops after processing all available data. If ``poll_every`` is set to a trigger interval,
    such as ``"5 minutes"``, it runs until stopped.
    """

    folder: str
    poll_every: str | None = None

    def upsert(self, aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert the updated rows of a streaming aggregation and return the output table."""
        table = KeyedTable(
            aggregated_df.sparkSession,
            f"{self.folder}/table",
            aggregated_df.schema,
            keys,
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_name = f"batch-{batch_id}"
            if table.holds(batch_name):
                # A batch replayed after a restart must still be evaluated, or its state store updates won't commit.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_name, batch_df)

        self._run(
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )
        return table.read()

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append a stream to a Parquet table and return that table."""
        self._run(
            stream_df.writeStream.format("parquet").option(
                "path", f"{self.folder}/table"
            )
        )
        return read_folders(
            stream_df.sparkSession, [f"{self.folder}/table"], stream_df.schema
        )

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
