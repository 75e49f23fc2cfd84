"""End-to-end migration of a single root path."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagferry.functions.ddl import COMPAT, SAFE, validate_style
from tagferry.model import ADDRESS_COLUMNS, EXECUTE_MODE, PLAN_ORDER, TABLE_NAME_COLUMNS
from tagferry.operators import state
from tagferry.operators.changes import to_writes
from tagferry.operators.hits import AllowedTypes, build_unsupported_notices
from tagferry.operators.lanes import assign_lanes
from tagferry.operators.membership import build_bloom_filter
from tagferry.operators.statements import render, script, filter_unquotable
from tagferry.operators.submission import CHUNK_SIZE, ConnectionFactory, submit_live
from tagferry.plans.exports import Exports
from tagferry.registry import job
from tagferry.runtime.caching import cached
from tagferry.runtime.scratch import materialize
from tagferry.runtime.session import run_in_parallel
from tagferry.sources.inputs import Inputs, Source
from tagferry.sources.outputs import OutputVersion, publish

DRY_RUN = "dry run"
DEFAULT_ROOT = "mssql://dw1.example"

# Views have no handler. Allow them so they are reported instead of silently dropped.
REPORTED_TYPES = ("sql_view",)

logger = logging.getLogger(__name__)


class RejectedInput(Exception):
    """Raised on invalid input in a strict migration. `results` contains only the errors."""

    def __init__(self, results: OutputVersion):
        super().__init__(f"The input has faults, which are listed in {results.folder}.")
        self.results = results


@dataclass(frozen=True)
class Migration:
    """Configuration for a migration run.

    Attributes:
        root: the source path to migrate; None if the export is already scoped.
        allowed_types: the hit types to accept; defaults to all types with a handler.
        mode: 'execute statements' (exact match) also writes the new target state. Any other value
            is a dry run.
        style: the SQL rendering style, 'safe' or 'compat'; see `tagferry.functions.ddl`.
        strict: whether invalid input fails the run instead of only being quarantined.
    """

    root: str | None = None
    allowed_types: AllowedTypes = None
    mode: str | None = DRY_RUN
    style: str = SAFE
    strict: bool = False

    def __post_init__(self) -> None:
        validate_style(self.style)

    @property
    def executes(self) -> bool:
        return self.mode == EXECUTE_MODE


def migrate(
    spark: SparkSession,
    source: Source,
    migration: Migration,
    output_dir: str | None = None,
) -> OutputVersion:
    """Run a migration and return its output version.

    The output contains the ordered `script`, the equivalent `statements` table, the `rejects`, the
    `unsupported` hits and, in the safe style, the `unsafe` changes excluded from the script.
    Execute mode adds `target_tags` and `target_comments`: the state that the next run should read.

    Raises:
        RejectedInput: if the migration is strict and there are rejects or unsafe changes.
    """
    exports = Exports(spark, source, migration.root, migration.allowed_types)
    with publish(spark, output_dir) as results:
        write_migration(exports, migration, results)
    return results


def write_migration(
    exports: Exports, migration: Migration, results: OutputVersion
) -> None:
    """Write all outputs documented in `migrate`, reading and shuffling the dumps only once."""
    logger.info(
        "%s: %s", "Executing" if migration.executes else "Dry run of", migration
    )
    with exports.changes_and_rejects() as (changes, rejects):

        def write_errors() -> tuple[DataFrame, ...]:
            if migration.style == SAFE:
                return results.write_tables(
                    rejects=rejects, unsafe=filter_unquotable(changes)
                )
            return results.write_tables(rejects=rejects)

        def write_unsupported() -> None:
            results.write_table("unsupported", _report_unsupported(exports))

        def write_changes() -> None:
            if migration.executes:
                _execute(exports, render(changes, migration.style), results)
            else:
                statements = results.write_table(
                    "statements", script(changes, migration.style)
                )
                results.write_script(statements, PLAN_ORDER)

        steps = [write_changes, write_unsupported]
        if not migration.strict:
            steps.append(write_errors)
        elif not all(errors.isEmpty() for errors in write_errors()):
            raise RejectedInput(results)
        run_in_parallel(exports.spark, *steps)


def build_target_tables(
    exports: Exports, writes: DataFrame, **options
) -> dict[str, DataFrame]:
    """Return both target state tables by name, with writes merged in; see `state.merge_writes`."""
    tags = state.merge_tags(exports.table("target_tags"), writes, **options)
    comments = state.merge_comments(exports.table("target_comments"), writes, **options)
    return {
        "target_tags": state.new_tag_table(tags),
        "target_comments": state.new_comment_table(comments),
    }


def resolve_allowed_types(allowed_types: AllowedTypes, source: Source) -> AllowedTypes:
    """Return `allowed_types` or, if None, all types with a handler plus `REPORTED_TYPES`."""
    if allowed_types is None:
        return (*Inputs.of(source).types.levels, *REPORTED_TYPES)
    return allowed_types


@job
def migrate_root_dry_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    root: str = DEFAULT_ROOT,
    allowed_types: AllowedTypes = None,
) -> DataFrame:
    """Generate a compat-style tag and comment script for one root without modifying the target.

    Produces SET TAGS and COMMENT statements for every database, schema and table under the root,
    for a data steward to review before they are applied. Invalid input does not fail the run.

    Writes: `script`, `statements`, `rejects` and `unsupported`.
    Returns: one row per `statement`, with the script's sort keys.
    """
    migration = Migration(
        root, resolve_allowed_types(allowed_types, source), DRY_RUN, COMPAT
    )
    return migrate(spark, source, migration, output_dir).read("statements")


@job
def migrate_root_safe_script(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    root: str = DEFAULT_ROOT,
    allowed_types: AllowedTypes = None,
) -> DataFrame:
    """Generate one root's script with quoted identifiers and escaped literals, for untrusted input.

    Without escaping, anyone who can edit a description can inject SQL. Identifiers containing `${`
    cannot be quoted safely, so changes to those objects are quarantined in `unsafe`.

    Writes: `script`, `statements`, `unsafe`, `rejects` and `unsupported`.
    Returns: one row per `statement`, with the script's sort keys.
    """
    migration = Migration(
        root, resolve_allowed_types(allowed_types, source), DRY_RUN, SAFE
    )
    return migrate(spark, source, migration, output_dir).read("statements")


@job
def migrate_root_execute(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    root: str = DEFAULT_ROOT,
    allowed_types: AllowedTypes = None,
) -> DataFrame:
    """Upsert one root's tags and comments into the target's state tables.

    The job is idempotent: the last write of a tag or comment wins and nothing is deleted, so
    rerunning on the output or after an interruption produces the same state.

    Writes: the new `target_tags` and `target_comments`, the ordered log of applied changes as
    `script` and `statements`, `rejects` and `unsupported`.
    Returns: every tag and comment in the new state, with a `written` flag for this run's writes.
    """
    migration = Migration(
        root, resolve_allowed_types(allowed_types, source), EXECUTE_MODE, COMPAT
    )
    results = migrate(spark, source, migration, output_dir)
    items = state.all_items(
        results.read("target_tags"), results.read("target_comments")
    )
    return items.selectExpr(
        *ADDRESS_COLUMNS, state.ITEM_KIND, "tag_key", "value", "n_writes > 0 AS written"
    )


@job
def schedule_parallel_execution(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    root: str = DEFAULT_ROOT,
    allowed_types: AllowedTypes = None,
    lanes: int = 16,
) -> DataFrame:
    """Partition one root's safe-style script into balanced lanes for parallel execution.

    No two lanes modify the same table, so any interleaving produces the same state as running the
    full script sequentially. Lane assignment is deterministic.

    Writes: `script`, partitioned by lane, `statements`, `unsafe` and `rejects`.
    Returns: one row per `statement` with its `lane`, its `statement_no` within the lane, and the
    full script's sort keys.
    """
    exports = Exports(spark, source, root, resolve_allowed_types(allowed_types, source))
    with publish(spark, output_dir) as results:
        with exports.changes_and_rejects() as (changes, rejects):
            rendered = render(changes).select(
                *TABLE_NAME_COLUMNS, *PLAN_ORDER, "statement"
            )
            full_script, _ = run_in_parallel(
                spark,
                lambda: materialize(rendered, "script"),
                lambda: results.write_tables(
                    unsafe=filter_unquotable(changes), rejects=rejects
                ),
            )
        statements = results.write_table("statements", assign_lanes(full_script, lanes))
        results.write_script(statements, ["statement_no"], split_by=["lane"])
    return statements


@job
def submit_statements_to_catalog(
    spark: SparkSession,
    source: Source,
    connect: ConnectionFactory,
    output_dir: str | None = None,
    root: str = DEFAULT_ROOT,
    allowed_types: AllowedTypes = None,
    connections: int = 8,
    stretch_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Submit one root's safe-style script to a live catalog in order, stopping on failure.

    `connect` is a DB-API connection factory. With one connection, nothing runs after a failed
    statement. With several, fewer than `stretch_size` statements on other tables may still run.

    Writes: `statements`, `unsafe`, `rejects` and `unsupported` before submission starts,
    then the `journal`.
    Returns: one row per `statement` with its sort keys, `status` and, if it failed, the `error`.
    """
    exports = Exports(spark, source, root, resolve_allowed_types(allowed_types, source))
    with publish(spark, output_dir) as results:
        with exports.changes_and_rejects() as (changes, rejects):
            statement_log, *_ = results.write_tables(
                statements=render(changes),
                unsafe=filter_unquotable(changes),
                rejects=rejects,
                unsupported=_report_unsupported(exports),
            )
        journal = submit_live(statement_log, connect, connections, stretch_size)
        entries = journal.select(*PLAN_ORDER, "statement", "status", "error")
        return results.write_table("journal", entries)


def _report_unsupported(exports: Exports) -> DataFrame:
    return build_unsupported_notices(
        exports.hit_outcomes(), "hit_seq", "id", "qualifiedName"
    )


def _execute(exports: Exports, statements: DataFrame, results: OutputVersion) -> None:
    """Write the statement log and derive the new state from it to keep the two consistent."""
    log = results.write_table("statements", statements)

    def write_state() -> None:
        with cached(build_bloom_filter(log.select(state.table_key()))) as bloom_filter:
            results.write_tables(
                **build_target_tables(exports, to_writes(log), tables=bloom_filter)
            )

    run_in_parallel(
        exports.spark, write_state, lambda: results.write_script(log, PLAN_ORDER)
    )
