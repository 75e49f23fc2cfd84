"""Jobs that discover undocumented table copies, missing classifications and subject areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tagferry.model import TABLE_NAME_COLUMNS
from tagferry.operators import subjects, suggestions
from tagferry.operators.similarity import (
    find_gaps_in_duplicate_tables,
    find_similar_tables,
)
from tagferry.plans.exports import Exports
from tagferry.registry import job
from tagferry.runtime.scratch import materialize
from tagferry.sources.inputs import Source
from tagferry.sources.outputs import publish


@job
def similar_table_definitions(spark: SparkSession, source: Source) -> DataFrame:
    """Find near-duplicate tables, since copies of sensitive data often lack the original's tags.

    Two tables match if each has at least 8 column names and the Jaccard similarity of those names
    is at least 80%.

    Returns: one row per pair with the intersection (`n_shared`) and union (`n_union`) sizes, and
    the number of columns classified in only one of the two tables (`n_conflicts`).
    """
    return find_similar_tables(Exports(spark, source).source_tables("classifications"))


@job
def copied_column_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find unclassified columns that are classified in exact copies of their table.

    Unlike a pairwise comparison, the output grows linearly with the number of copies.

    Returns: one row per such column with its most common `type_name` across copies, the number of
    copies using it (`n_agreeing`), and the number of tables with the same column names, including
    its own (`n_copies`).
    """
    return find_gaps_in_duplicate_tables(
        Exports(spark, source).source_tables("classifications")
    )


@job
def suggest_column_classifications(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Train on the stewards' classifications and suggest classes for unclassified columns.

    The features are a column's name, type, length and description. No tags are modified; the
    suggestions are for a steward to review.

    Writes: `predictions`, `suggestions`, and the model and baseline `accuracy` on held-out tables.
    Returns: one row per source column with its `fold`, its `actual` and `predicted` classes, and
    the prediction's `confidence`.
    """
    details = ("classifications", "data_type", "length", "raw_description")
    objects = Exports(spark, source).source_objects(*details)
    columns = materialize(suggestions.get_labelled_columns(objects), "columns")
    with publish(spark, output_dir) as results:
        scored = suggestions.predict(
            columns, materialize(suggestions.train(columns), "model")
        )
        predictions = results.write_table("predictions", scored)
        results.write_tables(
            suggestions=suggestions.suggestions(predictions),
            accuracy=suggestions.accuracy(predictions),
        )
    return predictions


@job
def cluster_tables_by_subject(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    n_subjects: int = 16,
    max_passes: int = subjects.MAX_ITERATIONS,
) -> DataFrame:
    """Cluster tables into subject areas based on the words in their names and descriptions.

    Each subject gets a proposed label and a migration wave, so tables can be migrated in phases,
    starting with the least sensitive subject.

    Writes: `tables` and `subjects`.
    Returns: one row per source table with its `subject`, `proposed_label` and `wave`.
    """
    tables = Exports(spark, source).source_tables("raw_description", "classifications")
    vocabularies = materialize(
        subjects.build_table_vocabularies(tables), "vocabularies"
    )
    clustered = subjects.assign_subjects(vocabularies, n_subjects, max_passes)
    with publish(spark, output_dir) as results:
        assignments = results.write_table("tables", clustered)
        summaries = results.write_table(
            "subjects", subjects.describe_subjects(assignments)
        )
    # The summaries are small enough to broadcast: one row per subject.
    return assignments.join(broadcast(summaries), "subject").select(
        "guid", *TABLE_NAME_COLUMNS, "subject", "proposed_label", "wave"
    )
