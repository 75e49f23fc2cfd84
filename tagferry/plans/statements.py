"""Jobs that build the change plan for a full export and the plain SQL statements for each level."""

from pyspark.sql import DataFrame, SparkSession

from tagferry.functions.ddl import COMPAT
from tagferry.operators.changes import plan_changes
from tagferry.operators.objects import extract_container_assets
from tagferry.operators.statements import render
from tagferry.plans.exports import Exports
from tagferry.registry import job
from tagferry.sources.inputs import Source
from tagferry.sources.outputs import publish


@job
def change_plan(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the typed, ordered plan of all tag and comment writes.

    The plan stores values rather than SQL, so it can be filtered, joined and applied to any target.

    Writes: `plan`.
    Returns: one row per write, with its order, address, `kind`, `tag_key` and unescaped `value`.
    """
    with publish(spark, output_dir) as version:
        return version.write_table("plan", Exports(spark, source).writes())


@job
def catalog_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Generate catalog-level tag and comment statements for each database hit.

    Returns: one row per plain `statement`. The step order within a hit is labels, comment,
    endorsements, classifications.
    """
    return _render_container_statements(Exports.of_level(spark, source, "catalog"))


@job
def schema_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Generate tag and comment statements for each schema hit.

    Returns: one row per plain `statement`. The step order within a hit is endorsements,
    classifications, comment, labels.
    """
    return _render_container_statements(Exports.of_level(spark, source, "schema"))


@job
def table_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Generate tag and comment statements for each table hit, excluding its columns.

    Returns: one row per plain `statement`. The step order within a hit is labels, endorsements,
    classifications, comment.
    """
    return _render_container_statements(Exports.of_level(spark, source, "table"))


@job
def column_tag_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Generate tag statements for classified and endorsed columns.

    An endorsed column is always tagged 'Certified'. Column labels are not migrated.

    Returns: one row per plain `statement`; a column's endorsements precede its classifications.
    """
    changes = Exports.of_level(spark, source, "table").tag_changes()
    statements = render(changes.filter("level = 'column'"), COMPAT)
    return statements.select("hit_seq", "col_pos", "sub_step", "item_pos", "statement")


@job
def column_comment_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Generate comment statements from column descriptions.

    Returns: one plain `statement` per column whose description is non-empty after stripping markup.
    """
    changes = Exports.of_level(spark, source, "table").comment_changes()
    statements = render(changes.filter("level = 'column'"), COMPAT)
    return statements.select("hit_seq", "col_pos", "statement")


def _render_container_statements(exports: Exports) -> DataFrame:
    changes = plan_changes(
        extract_container_assets(exports.resolved_hits()), exports.dictionary
    )
    return render(changes, COMPAT).select("hit_seq", "step", "item_pos", "statement")
