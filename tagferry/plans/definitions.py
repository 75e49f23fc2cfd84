"""Table schema and DDL jobs. Tables must exist in the target before they can be tagged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagferry.model import TABLE_NAME_COLUMNS
from tagferry.operators import definitions, renames
from tagferry.operators.joins import lookup_join
from tagferry.operators.moves import TableMoves
from tagferry.plans.exports import PLAN_DETAILS, Exports, RecrawledExports
from tagferry.registry import job
from tagferry.runtime.scratch import materialize
from tagferry.runtime.session import run_in_parallel
from tagferry.sources.inputs import Source
from tagferry.sources.outputs import publish


@job
def table_definitions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write each table's definition: its columns in order, with their types and metadata.

    Writes: `definitions`, with the columns nested.
    Returns: one row per table with its `column_list` as text, and counts of its columns, columns
    with a description and column classifications.
    """
    details = ("data_type", "length", "raw_description", "classifications")
    table_defs = definitions.table_definitions(
        Exports(spark, source).entities(*details)
    )
    with publish(spark, output_dir) as results:
        return definitions.summarize_definitions(
            results.write_table("definitions", table_defs)
        )


@job
def map_column_types(spark: SparkSession, source: Source) -> DataFrame:
    """Map each source column's type to the target's SQL dialect.

    Returns: one row per source column with its `data_type`, `length`, `target_type` and whether
    the type name has `changed`.
    """
    return definitions.column_types(
        Exports(spark, source).source_objects("data_type", "length")
    )


@job
def create_table_ddl(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write a plain CREATE TABLE statement for every table that has a usable column.

    Table names are neither qualified nor quoted; `create_missing_tables` does both.

    Writes: `script`, `rejects` (tables where no column has both a name and a type), and `tables`
    (both valid and rejected).
    Returns: one row per created table with its `n_columns` and `statement`.
    """
    tables = definitions.create_statements(Exports(spark, source).entities("data_type"))
    with publish(spark, output_dir) as results:
        written = results.write_table("tables", tables)
        statements = written.filter("n_columns > 0")
        rejects = written.filter("n_columns = 0").selectExpr(
            "guid", "'no_columns' AS reason"
        )
        run_in_parallel(
            spark,
            lambda: results.write_script(statements),
            lambda: results.write_table("rejects", rejects),
        )
    return statements


@job
def create_missing_tables(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write safe CREATE TABLE statements for source tables missing from the target.

    Writes: `tables`, and the 'ready' statements as `script`.
    Returns: one row per missing table with its `status` ('ready', 'no_columns' or 'unsafe_text')
    and, if ready, its `statement`.
    """
    exports = Exports(spark, source)
    missing_tables = definitions.missing_table_statements(
        exports.source_tables("data_type"), exports.table("target_objects")
    )
    return _publish_ready("tables", missing_tables, output_dir)


@job
def create_missing_namespaces(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write safe CREATE statements for catalogs and schemas missing from the target.

    Run this script before the `create_missing_tables` script, which depends on them.

    Writes: `namespaces`, and the 'ready' statements as `script`, catalogs first.
    Returns: one row per missing catalog or schema with its `n_tables` in the source, its `status`
    ('ready' or 'unsafe_text') and, if ready, its `statement`.
    """
    exports = Exports(spark, source)
    missing_namespaces = definitions.missing_namespace_statements(
        exports.source_containers(), exports.table("target_objects")
    )
    order = ("level", "catalog_name", "schema_name")
    return _publish_ready("namespaces", missing_namespaces, output_dir, order)


@job
def add_missing_columns(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write safe statements that add source columns missing from the target tables.

    Tagging or commenting on a missing column would stop the migration. Each source type is mapped
    to a type that the target supports.

    Writes: `tables`, and the 'ready' statements as `script`.
    Returns: one row per table with its missing column count (`n_columns`), its `status` ('ready',
    'unsafe_text' or 'unsupported_type') and, if ready, its `statement`.
    """
    exports = Exports(spark, source)
    statements = definitions.missing_column_statements(
        exports.source_tables("data_type"), exports.table("target_objects")
    )
    return _publish_ready("tables", statements, output_dir)


@job
def follow_table_renames(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write safe RENAME statements for source tables that exist in the target under an old name.

    Tagging these tables fails until they are renamed. Run this script before the
    `create_missing_tables` script, which would otherwise create duplicate tables.

    Writes: `renames`, and the 'ready' statements as `script`.
    Returns: one row per table with its old names and a `status`: 'in_use' if a source table has the
    old name, 'ambiguous' if another rename shares either name, 'other_schema', 'unsafe_text', or
    'ready' with a `statement`.
    """
    exports = Exports(spark, source)
    history = renames.table_name_history(exports.flat_dumps())
    table_renames = renames.table_renames(history, exports.table("target_objects"))
    return _publish_ready("renames", table_renames, output_dir)


@job
def follow_column_renames(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write safe RENAME COLUMN statements for columns with the same guid but a new name.

    Renaming preserves their tags and comments in the target. Run this script before the
    `add_missing_columns` script, which would add duplicates. Includes a second crawl if provided.

    Writes: `renames`, and the 'ready' statements as `script`.
    Returns: one row per column with its `old_name` in the target and a `status`: 'name_taken'
    if the target also has the new name, 'in_use' if another source column has the old name,
    'ambiguous' if another rename shares either name, 'unsafe_text', or 'ready' with a `statement`.
    """
    exports = RecrawledExports(spark, source)
    dumps = exports.flat_dumps()
    history = renames.column_name_history(dumps, renames.table_name_history(dumps))
    column_renames = renames.column_renames(history, exports.table("target_objects"))
    return _publish_ready("renames", column_renames, output_dir)


@job
def move_renamed_tables(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write a safe script that recreates and retags tables that moved to another schema.

    RENAME cannot move a table across schemas. The new table and its columns inherit the old tags
    and comments, with source values taking precedence. The old table is not dropped and no data is
    copied. Includes a second crawl if provided.

    Writes: `statements`, the 'ready' ones as `script` with each table's CREATE first, and
    `stranded` (tags and comments of old columns missing from the new table).
    Returns: one row of `kind` 'create' per moved table, with a `status` as in
    `create_missing_tables`. If 'ready', also one row per object of `kind` 'tags' and 'comment'.
    """
    exports = RecrawledExports(spark, source)
    history = materialize(
        renames.table_name_history(exports.flat_dumps()), "table-history"
    )
    table_renames = renames.table_renames(history, exports.table("target_objects"))
    moved = materialize(table_renames.filter("status = 'other_schema'"), "moved")
    name_matches = lookup_join(
        history.select("guid", "names.*"), moved, TABLE_NAME_COLUMNS, "left_semi"
    )
    entities = exports.entities_of(
        name_matches.selectExpr("guid AS id"), "data_type", *PLAN_DETAILS
    )
    moves = TableMoves.plan(
        moved,
        materialize(entities, "entities"),
        exports.dictionary,
        exports.target_items(),
    )
    with publish(spark, output_dir) as results:
        written, _ = results.write_tables(
            statements=moves.statements(), stranded=moves.stranded
        )
        ready = written.filter("status = 'ready'").selectExpr(
            "*", "kind != 'create' AS follows"
        )
        results.write_script(ready, ["guid", "follows", "column_name", "kind"])
    return written


@job
def column_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare column names and types for tables present in both catalogs.

    Returns: one row per mismatched column with its `source_type`, `target_type` and `status`:
    'only_source', 'only_target' or 'type_differs'.
    """
    exports = Exports(spark, source)
    return definitions.column_differences(
        exports.source_tables("data_type"), exports.table("target_objects")
    )


def _publish_ready(
    name: str, candidates: DataFrame, output_dir: str | None, order: Sequence[str] = ()
) -> DataFrame:
    with publish(candidates.sparkSession, output_dir) as results:
        written = results.write_table(name, candidates)
        results.write_script(written.filter("status = 'ready'"), order)
    return written
