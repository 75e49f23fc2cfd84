"""Submit a script to a live catalog one statement at a time, stopping at the first failure."""

from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tagferry.functions.addresses import case_folded_names
from tagferry.model import PLAN_ORDER, TABLE_NAME_COLUMNS
from tagferry.operators.windows import with_row_number
from tagferry.runtime.scratch import materialize, new_scratch_path
from tagferry.sources.schemas import TEXT, build_struct

# Opens a DB-API connection to the target in autocommit mode.
ConnectionFactory = Callable[[], Any]

CHUNK_SIZE = 1000


def submit_live(
    statements: DataFrame,
    connect: ConnectionFactory,
    connections: int,
    stretch_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Run a materialized table of statements against a live catalog from the executors.

    The script runs in consecutive chunks and stops after the first chunk with a failure. The first
    chunk has one statement per connection, and chunk sizes double up to `stretch_size`. Fewer than
    `stretch_size` statements can therefore run after a failed one, regardless of script length.

    Statements on different tables are independent, so each chunk is repartitioned by table into
    `connections` partitions. Each partition runs in script order and stops at its first failure,
    including a connection failure. With one connection, the whole run stops at that statement.

    If a task is lost, its partition is replayed from the start, which is idempotent. Disable
    speculative execution for this job, or two attempts of a task could interleave their statements.

    Returns:
        The journal: each statement with a `status` of 'applied', 'failed' or 'not_submitted', and
        an `error` if it failed.
    """
    if min(connections, stretch_size) < 1:
        raise ValueError(
            "Submitting needs a connection, and a stretch needs a statement."
        )
    spark = statements.sparkSession
    # Sort the files so that each chunk reads only its own range of rows.
    script = materialize(
        with_row_number(statements, PLAN_ORDER, "place").orderBy("place"), "script"
    )
    journal_dir = new_scratch_path(spark, "journal")
    schema = build_struct(script.schema, status=TEXT, error=TEXT)
    n_statements = script.count()
    n_processed = 0
    journal_paths = []
    while n_processed < n_statements:
        chunk_end = n_processed + min(max(n_processed, connections), stretch_size)
        chunk = script.filter(f"place > {n_processed} AND place <= {chunk_end}")
        partitioned = chunk.repartition(
            connections, struct(*case_folded_names(TABLE_NAME_COLUMNS))
        )
        journal = partitioned.sortWithinPartitions("place").mapInArrow(
            _make_lane_runner(connect), schema
        )
        n_processed = chunk_end
        path = f"{journal_dir}/{chunk_end:012d}"
        journal.write.parquet(path)
        journal_paths.append(path)
        if (
            not spark.read.schema(schema)
            .parquet(path)
            .filter("status = 'failed'")
            .isEmpty()
        ):
            break
    unsubmitted = script.filter(f"place > {n_processed}").selectExpr(
        "*", "'not_submitted'", "NULL"
    )
    return (
        spark.read.schema(schema)
        .parquet(*journal_paths)
        .union(unsubmitted)
        .drop("place")
    )


def _make_lane_runner(connect: ConnectionFactory) -> Callable[[Iterator], Iterator]:
    def submit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection, cursor, has_failed = None, None, False

        def submit(statement: str) -> tuple[str, str | None]:
            nonlocal connection, cursor, has_failed
            if has_failed:
                return "not_submitted", None
            try:
                if cursor is None:
                    connection = connect()
                    cursor = connection.cursor()
                cursor.execute(statement)
            except Exception as exc:
                # Catch broadly because each DB-API driver defines its own exception classes.
                has_failed = True
                return "failed", f"{type(exc).__name__}: {exc}"
            return "applied", None

        try:
            for batch in batches:
                statuses, errors = zip(
                    *map(submit, batch["statement"].to_pylist()), strict=True
                )
                batch = batch.append_column("status", pa.array(statuses, pa.string()))
                yield batch.append_column("error", pa.array(errors, pa.string()))
        finally:
            # Closing a dropped connection may raise; ignore that to keep the partition's journal.
            if connection is not None:
                with suppress(Exception):
                    connection.close()

    return submit_partition
