"""Identify missing or stale entities and fetch them from the source catalog."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.pandas.types import to_arrow_schema

from tagferry.operators.windows import with_row_number
from tagferry.sources.schemas import TABLE_SCHEMAS

# Takes a hit's id, path and type, and returns the source's response as a dump.
FetchFunction = Callable[[str, str | None, str], Mapping[str, Any]]

# Authenticates with the source and returns a fetch function. Called once per task.
SourceFactory = Callable[[], FetchFunction]

# A response can be several megabytes, so batches are kept small to limit memory use.
_RESPONSES_PER_BATCH = 100


def build_fetch_backlog(routed_hits: DataFrame, entities: DataFrame) -> DataFrame:
    """Return each id whose entity is missing or stale for its latest hit, with the `reason`."""
    latest_hit = F.max(struct("found_at", "hit_seq", "entityType", "qualifiedName"))
    hits_by_guid = (
        routed_hits.where("id IS NOT NULL")
        .groupBy(col("id").alias("guid"))
        .agg(latest_hit.alias("hit"), count("*").alias("n_hits"))
    )
    reason = """
        CASE
            WHEN fetched_at IS NULL THEN 'never_fetched'
            WHEN fetched_at >= hit.found_at THEN NULL
            WHEN NOT own_type <=> hit.entityType THEN 'other_type'
            WHEN NOT qualified_name <=> coalesce(hit.qualifiedName, qualified_name) THEN 'moved'
        END AS reason
    """
    candidates = hits_by_guid.join(entities, "guid", "left").selectExpr(
        "guid AS id",
        "hit.hit_seq",
        "hit.entityType AS entity_type",
        "hit.qualifiedName AS qualified_name",
        "n_hits",
        reason,
    )
    return candidates.where("reason IS NOT NULL")


def fetch_lines(
    backlog: DataFrame, source_factory: SourceFactory, n_connections: int
) -> DataFrame:
    """Fetch the backlog on executors over `n_connections` connections as `export_lines` rows.

    Requests run lazily, when the result is written. A failed request produces an error object that
    is quarantined on load, so its id reappears in the next backlog. Line ids are offset by the
    current time in nanoseconds, so they sort after those of earlier fetches and do not collide with
    them.
    """
    schema = to_arrow_schema(TABLE_SCHEMAS["export_lines"])
    base_line_id = time.time_ns()

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch = source_factory()

        def fetch_line(request: dict) -> dict:
            try:
                response = fetch(
                    request["id"], request["qualified_name"], request["entity_type"]
                )
            except Exception as exc:
                # Catch broadly because each client defines its own exception classes.
                response = {
                    "error": f"{type(exc).__name__}: {exc}",
                    "id": request["id"],
                }
            return {
                "line_id": base_line_id + request["place"],
                "written_at": datetime.now(timezone.utc).replace(tzinfo=None),
                "kind": "entity",
                "body": json.dumps(response),
            }

        for batch in batches:
            for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                requests = batch.slice(start, _RESPONSES_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [fetch_line(request) for request in requests], schema
                )

    partitioned = with_row_number(backlog, ["hit_seq"], "place").repartition(
        n_connections, "id"
    )
    return partitioned.mapInArrow(fetch_partition, TABLE_SCHEMAS["export_lines"])
