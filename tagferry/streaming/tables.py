"""Parquet streaming sinks with exactly-once semantics.

After a failure, Spark replays the last micro-batch, which must be fully recomputed to rebuild the
streaming state. Each attempt is published as a version numbered by batch ID. Readers select one
committed version per batch ID, so they never see partial or duplicate batches.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagferry.sources.outputs import iter_finished_versions, latest_version, publish


class NoCommittedBatchError(LookupError):
    """Raised when a streaming table is read before any batch has been committed."""


@dataclass(frozen=True)
class BatchLog:
    """Append-only tables with one directory per batch. Each batch's tables commit atomically."""

    spark: SparkSession
    folder: str

    def append(self, batch_id: int, **tables: DataFrame) -> None:
        """Append a batch's rows to each table."""
        with publish(self.spark, self.folder, batch_id) as version:
            version.write_tables(**tables)

    def read(self, name: str, start_batch_id: int = 0) -> DataFrame:
        """Read a table's committed rows from `start_batch_id` onwards."""
        versions = iter_finished_versions(self.spark, self.folder, start_batch_id)
        paths = [version.path(name) for version in versions]
        if not paths:
            raise NoCommittedBatchError(
                f"No batch has been written to {self.folder} yet."
            )
        return self.spark.read.parquet(*paths)


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with batch size, not table size.

    `merge` reduces rows to one per key and must be idempotent and order-independent. Each batch
    writes only its own merged rows as a delta, and reads merge the recent batches. A full snapshot
    is written instead every `snapshot_every` batches to bound read amplification.
    """

    log: BatchLog
    merge: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 16

    def upsert(self, batch_id: int, df: DataFrame, **side_tables: DataFrame) -> None:
        """Upsert a batch and append `side_tables` to the log in the same commit."""
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            df = df.unionByName(self.log.read("rows", batch_id - self.snapshot_every))
        self.log.append(batch_id, rows=self.merge(df), **side_tables)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        latest = latest_version(self.log.spark, self.log.folder)
        last_batch_id = latest.number if latest else 0
        return self.merge(
            self.log.read("rows", last_batch_id - last_batch_id % self.snapshot_every)
        )
