"""Versioned publishing of job results.

Each run writes a new numbered directory under its output directory and commits it by writing a
marker file last. Nothing is overwritten or deleted, so a failed run leaves all earlier results
readable, and the tables of a run are published atomically.
"""

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagferry.runtime import files
from tagferry.runtime.scratch import new_scratch_path
from tagferry.runtime.session import run_in_parallel

FINISHED_MARKER = "_FINISHED"

# These tables get only a few rows per task, so they are rebalanced to avoid small files.
SPARSE_TABLES = ("rejects", "quarantine", "unsafe", "unsupported")

# Matches `<version number>-<attempt id>`.
_VERSION_NAME = re.compile(r"([0-9]{6,})-[0-9a-f]{8}")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputVersion:
    """The directory containing the results of one run or one streaming micro-batch."""

    spark: SparkSession
    number: int
    folder: str
    _written: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def path(self, name: str) -> str:
        """Return the path of a table or the script in this version."""
        return f"{self.folder}/{name}"

    def names(self) -> list[str]:
        """Return the names of this version's tables and script."""
        entries = files.list_names(self.spark, self.folder)
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def read(self, name: str) -> DataFrame:
        """Read a table from this version."""
        if name in self._written:
            return self._written[name]
        return self.spark.read.parquet(self.path(name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        logger.info("Writing %s", self.path(name))
        output_df = df.hint("rebalance") if name in SPARSE_TABLES else df
        output_df.write.parquet(self.path(name))
        self._written[name] = self.spark.read.schema(df.schema).parquet(self.path(name))
        return self._written[name]

    def write_tables(self, **tables: DataFrame) -> tuple[DataFrame, ...]:
        """Write several tables concurrently and return the written tables in argument order."""
        writes = (partial(self.write_table, name, df) for name, df in tables.items())
        return run_in_parallel(self.spark, *writes)

    def write_script(
        self,
        statements: DataFrame,
        order_by: Sequence[str] = (),
        split_by: Sequence[str] = (),
    ) -> None:
        """Write the `statement` column as text files that form one script in part-number order.

        Independent statements need no `order_by`. Sorting scans its input twice, so pass a
        materialized table rather than an expensive query plan. The output is partitioned by the
        `split_by` columns, with one script per partition directory.
        """
        logger.info("Writing %s", self.path("script"))
        output_df = statements.orderBy(*split_by, *order_by) if order_by else statements
        output_df.select(*split_by, "statement").write.partitionBy(split_by).text(
            self.path("script")
        )


@contextmanager
def publish(
    spark: SparkSession, output_dir: str | None, number: int | None = None
) -> Iterator[OutputVersion]:
    """Yield a new output version and mark it as finished only if the block succeeds.

    `output_dir` defaults to shared scratch storage, and `number` to the next version number.
    """
    output_dir = output_dir or new_scratch_path(spark, "output")
    if number is None:
        latest = latest_version(spark, output_dir)
        number = latest.number + 1 if latest else 0
    version = OutputVersion(
        spark, number, f"{output_dir}/{number:06d}-{uuid.uuid4().hex[:8]}"
    )
    yield version
    files.touch(spark, version.path(FINISHED_MARKER))
    logger.info("Finished %s", version.folder)


def iter_finished_versions(
    spark: SparkSession, output_dir: str, min_number: int = 0
) -> Iterator[OutputVersion]:
    """Yield finished versions numbered `min_number` or higher, newest first and one per number."""
    matches = (
        _VERSION_NAME.fullmatch(name) for name in files.list_names(spark, output_dir)
    )
    attempts = sorted(
        ((int(match[1]), match[0]) for match in matches if match), reverse=True
    )
    previous_number = None
    for number, name in attempts:
        version = OutputVersion(spark, number, f"{output_dir}/{name}")
        if min_number <= number != previous_number and files.is_file(
            spark, version.path(FINISHED_MARKER)
        ):
            previous_number = number
            yield version


def latest_version(spark: SparkSession, output_dir: str) -> OutputVersion | None:
    """Return the latest finished version in `output_dir`, or None if there is none."""
    return next(iter_finished_versions(spark, output_dir), None)
