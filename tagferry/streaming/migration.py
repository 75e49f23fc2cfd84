"""Streaming migration jobs. Search hits are streamed; the dumps and the dictionary are static."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagferry.model import ADDRESS_COLUMNS, ITEM_KEY, PLAN_ORDER
from tagferry.operators.changes import plan_changes, to_writes
from tagferry.operators.grouping import latest_per_key
from tagferry.operators.hits import routed_hits
from tagferry.operators.objects import extract_hit_assets
from tagferry.operators.rejects import find_rejects
from tagferry.operators.state import ITEM_KIND
from tagferry.plans.exports import PLAN_DETAILS, Exports
from tagferry.registry import job
from tagferry.runtime.caching import cached, warm_cache
from tagferry.sources.inputs import Source
from tagferry.streaming.streams import StreamJob
from tagferry.streaming.tables import UpsertTable


@job
def stream_change_plan(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append the writes for incoming hits to the change plan with exactly-once semantics.

    Writes: the `plan` and `rejects` rows of each micro-batch.
    Returns: the cumulative plan, with the same schema as `change_plan`.
    """
    stream_job = StreamJob(spark, source, output_dir)
    exports = Exports(spark, source)

    def append_batch(
        resolved_df: DataFrame, writes_df: DataFrame, batch_id: int
    ) -> None:
        rejects_df = find_rejects(resolved_df, exports.dictionary)
        stream_job.log.append(batch_id, plan=writes_df, rejects=rejects_df)

    _plan_each_batch(stream_job, exports, append_batch)
    return stream_job.log.read("plan")


@job
def stream_apply_changes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Keep the target's tags and comments in sync with incoming hits.

    Each item stores the plan position of its last write, so a late-arriving hit cannot overwrite
    one that comes later in plan order. The target's initial state sorts before all planned writes.

    Writes: the state table, upserted on each micro-batch.
    Returns: every tag and comment with its `value` and the `last_hit_seq` that wrote it, if any.
    """
    stream_job = StreamJob(spark, source, output_dir)
    exports = Exports(spark, source)
    state_table = UpsertTable(
        stream_job.log, lambda df: latest_per_key(df, ITEM_KEY, PLAN_ORDER)
    )

    def upsert_batch(_: DataFrame, writes_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            writes_df = writes_df.unionByName(
                exports.target_items(), allowMissingColumns=True
            )
        state_table.upsert(batch_id, writes_df.drop("kind"))

    _plan_each_batch(stream_job, exports, upsert_batch)
    return state_table.read().selectExpr(
        *ADDRESS_COLUMNS, ITEM_KIND, "tag_key", "value", "hit_seq AS last_hit_seq"
    )


def _plan_each_batch(
    stream_job: StreamJob,
    exports: Exports,
    sink: Callable[[DataFrame, DataFrame, int], None],
) -> None:
    """Plan each micro-batch and pass its resolved hits and writes to `sink`.

    Only dumps referenced by the batch's hits are shuffled, and the join is reused for all outputs.
    """

    def plan_batch(hits_df: DataFrame, batch_id: int) -> None:
        routed_df = routed_hits(hits_df, types=exports.types)
        with cached(exports.resolve_some(routed_df, *PLAN_DETAILS)) as resolved_df:
            warm_cache(resolved_df)
            changes_df = plan_changes(
                extract_hit_assets(resolved_df), exports.dictionary
            )
            sink(resolved_df, to_writes(changes_df), batch_id)

    stream_job.for_each_batch(stream_job.read("search_hits"), plan_batch)
