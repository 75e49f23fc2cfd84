"""Jobs that batch-process a table of migration requests, each with its own root, types and mode."""

from pyspark.sql import DataFrame, SparkSession

from tagferry.functions.ddl import COMPAT
from tagferry.operators import runs
from tagferry.operators.changes import plan_changes, to_writes
from tagferry.operators.hits import build_unsupported_notices
from tagferry.operators.joins import lookup_join
from tagferry.operators.objects import extract_hit_assets
from tagferry.operators.rejects import find_rejects
from tagferry.operators.statements import script
from tagferry.plans.exports import PLAN_DETAILS, Exports
from tagferry.plans.migration import build_target_tables
from tagferry.registry import job
from tagferry.runtime.caching import cached
from tagferry.runtime.scratch import materialize
from tagferry.runtime.session import run_in_parallel
from tagferry.sources.inputs import Source
from tagferry.sources.outputs import publish


@job
def scope_hits_to_roots(spark: SparkSession, source: Source) -> DataFrame:
    """List the hits under each requested root to preview each run's scope.

    Roots match on whole path segments, so `/stg` does not match `/stg_old`.

    Returns: one row per run and hit with the relative path (`remainder`) and its `depth`.
    """
    exports = Exports(spark, source)
    run_hits = runs.match_hits_to_runs(
        exports.table("run_requests"), exports.table("search_hits")
    )
    return runs.extract_relative_paths(run_hits)


@job
def unsupported_hits(spark: SparkSession, source: Source) -> DataFrame:
    """Report each run's hits whose type is allowed but has no handler, such as views.

    Returns: one row per run and hit with the `entity_type` and a `message`.
    """
    exports = Exports(spark, source)
    unhandled_hits = exports.hit_outcomes().filter("level IS NULL")
    run_hits = runs.route_for_runs(
        exports.table("run_requests"), unhandled_hits, exports.types
    )
    return build_unsupported_notices(run_hits, "run_id", "hit_seq")


@job
def migrate_requested_runs(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Process all migration requests in a single pass over the export.

    Only runs whose mode is exactly 'execute statements' modify the target. They are applied in
    `run_id` order.

    Writes: all runs' `statements` and `unsupported` hits, the run summaries as `accounts`, and the
    new `target_tags` and `target_comments`.
    Returns: one row per request with its hit and statement counts.
    """
    exports = Exports(spark, source)
    requests = exports.table("run_requests")
    run_hits, changes = run_in_parallel(
        spark,
        lambda: _materialize_run_hits(exports, requests),
        lambda: materialize(exports.changes(), "changes"),
    )
    executed_writes = runs.get_executed_writes(run_hits, to_writes(changes))
    with publish(spark, output_dir) as results:
        results.write_tables(
            statements=runs.fan_out_to_runs(run_hits, script(changes, COMPAT)),
            unsupported=build_unsupported_notices(run_hits, "run_id", "hit_seq"),
            accounts=runs.summarize_runs(requests, run_hits, changes),
            **build_target_tables(exports, executed_writes, order=runs.RUN_ORDER),
        )
    return results.read("accounts")


@job
def migrate_strict_gate(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate each request's input and generate scripts only for the runs that pass.

    Use this when a missing tag is worse than a delayed one. A validation error blocks only the runs
    whose scope includes it. Planning starts only after all runs have been validated.

    Writes: the `statements` of passed runs, the `rejects` of blocked runs, and the `verdicts`.
    Returns: one row per request with its `status` ('passed' or 'blocked'), error count, first
    error and released statement count.
    """
    exports = Exports(spark, source)
    requests = exports.table("run_requests")
    with cached(exports.resolved_hits(*PLAN_DETAILS)) as resolved:
        run_hits, rejects = run_in_parallel(
            spark,
            lambda: _materialize_run_hits(exports, requests),
            lambda: materialize(find_rejects(resolved, exports.dictionary), "rejects"),
        )
        run_statuses = materialize(
            runs.validate_runs(requests, run_hits, rejects), "verdicts"
        )

        def write_statements() -> DataFrame:
            passed_run_hits = lookup_join(
                run_hits,
                run_statuses.filter("status = 'passed'"),
                ["run_id"],
                "left_semi",
            )
            valid_hits = resolved.join(
                runs.get_routed_hit_seqs(passed_run_hits), "hit_seq", "left_semi"
            )
            changes = plan_changes(extract_hit_assets(valid_hits), exports.dictionary)
            return results.write_table(
                "statements",
                runs.fan_out_to_runs(passed_run_hits, script(changes, COMPAT)),
            )

        def write_rejects() -> None:
            results.write_table("rejects", runs.fan_out_to_runs(run_hits, rejects))

        with publish(spark, output_dir) as results:
            statements, _ = run_in_parallel(spark, write_statements, write_rejects)
            return results.write_table(
                "verdicts", runs.count_released(run_statuses, statements)
            )


@job
def resume_stopped_runs(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Generate the unapplied statements for each run that was interrupted during execution.

    Writes: `statements`, sorted by `run_id` and `statement_no`.
    Returns: one row per run and remaining `statement`, with its `statement_no` in the full script.
    """
    exports = Exports(spark, source)
    requests = runs.filter_interrupted_runs(exports.table("run_requests"))
    run_hits = _materialize_run_hits(exports, requests)
    changes = Exports(
        spark, source, hit_seqs=runs.get_routed_hit_seqs(run_hits)
    ).changes()
    statements = materialize(script(changes, COMPAT), "statements")
    remaining = runs.get_remaining_statements(requests, run_hits, statements)
    with publish(spark, output_dir) as results:
        return results.write_table(
            "statements", remaining.orderBy("run_id", "statement_no")
        )


def _materialize_run_hits(exports: Exports, requests: DataFrame) -> DataFrame:
    run_hits = runs.route_for_runs(
        requests, exports.table("search_hits"), exports.types
    )
    return materialize(run_hits, "run-hits")
