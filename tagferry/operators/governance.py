"""Reports for data stewards on how the catalog is described and classified."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    desc,
    explode,
    expr,
    inline_outer,
    lit,
    min_by,
    row_number,
    sort_array,
    transform,
)

from tagferry.functions.classifications import distinct_types
from tagferry.model import (
    DEFAULT_TYPES,
    NAME_COLUMNS,
    OBJECT_KEY,
    TABLE_NAME_COLUMNS,
    SourceTypes,
)
from tagferry.operators.dictionary import get_display_names, get_latest_definitions
from tagferry.operators.graphs import shortest_distances
from tagferry.operators.grouping import aggregate_by
from tagferry.operators.joins import lookup_join
from tagferry.operators.lists import explode_non_null

_IS_CLASSIFIED = "size(classifications) > 0"


def compute_coverage(objects: DataFrame) -> DataFrame:
    """Count described, classified, endorsed and labelled objects per schema and level."""
    predicates = {
        "n_described": "description != ''",
        "n_classified": "array_contains(classifications.is_endorsement, false)",
        "n_endorsed": "array_contains(classifications.is_endorsement, true)",
        "n_labelled": "array_max(labels) IS NOT NULL",
    }
    counts = objects.groupBy("catalog_name", "schema_name", "level").agg(
        count("*").alias("n_objects"),
        *(
            expr(f"count_if({predicate}) AS {name}")
            for name, predicate in predicates.items()
        ),
    )
    return counts.selectExpr(
        "*",
        "n_described / n_objects AS described_share",
        "n_classified / n_objects AS classified_share",
    )


def compute_classification_usage(
    objects: DataFrame, type_definitions: DataFrame, types: SourceTypes = DEFAULT_TYPES
) -> DataFrame:
    """Return usage counts and a `status` for every classification that is defined or used."""
    usage_counts = aggregate_by(
        _explode_classifications(objects),
        ["type_name"],
        expr("count(*) AS n_objects"),
        expr("count_if(level = 'column') AS n_columns"),
        expr("count(DISTINCT catalog_name) AS n_catalogs"),
    )
    definitions = get_display_names(type_definitions).filter(
        col("type_name") != types.endorsement
    )
    status = """
        CASE
            WHEN is_defined IS NULL THEN 'undefined'
            WHEN n_objects = 0 THEN 'unused'
            WHEN display_name IS NULL THEN 'no_display_name'
            ELSE 'ok'
        END AS status
    """
    joined = definitions.withColumn("is_defined", lit(True)).join(
        usage_counts, "type_name", "full"
    )
    return joined.fillna(0).selectExpr(
        "type_name", "display_name", "n_objects", "n_columns", "n_catalogs", status
    )


def find_classification_gaps(
    tables: DataFrame, type_definitions: DataFrame
) -> DataFrame:
    """Find classifications that are set on a table's columns but missing from the table itself."""
    columns = tables.withColumn("own_types", distinct_types("classifications")).select(
        "guid", *TABLE_NAME_COLUMNS, "own_types", inline_outer("columns")
    )
    missing_types = array_except(distinct_types("classifications"), "own_types")
    gaps = (
        explode_non_null(columns.filter(_IS_CLASSIFIED), missing_types, "type_name")
        .groupBy("guid", *TABLE_NAME_COLUMNS, "type_name")
        .agg(
            count("*").cast("int").alias("n_columns"),
            min_by("column_name", "col_pos").alias("first_column"),
        )
    )
    return lookup_join(gaps, get_display_names(type_definitions), ["type_name"]).select(
        "guid",
        *TABLE_NAME_COLUMNS,
        "type_name",
        "display_name",
        "n_columns",
        "first_column",
    )


def rank_classified_tables(tables: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` tables in each catalog, ranked by number of classified columns.

    Spark applies the rank limit in every partition before the shuffle, so even for a large catalog
    each partition sends only a few rows to the ranking task.
    """
    with_types = tables.withColumn(
        "types", transform("columns.classifications", distinct_types)
    )
    counts = with_types.selectExpr(
        "guid",
        *TABLE_NAME_COLUMNS,
        "size(filter(types, names -> size(names) > 0)) AS n_classified",
        "size(array_distinct(flatten(types))) AS n_types",
        "size(types) AS n_columns",
    )
    window = Window.partitionBy("catalog_name").orderBy(
        desc("n_classified"), desc("n_types"), "guid"
    )
    ranked = counts.withColumn("table_rank", row_number().over(window))
    return ranked.filter(f"table_rank <= {top_n} AND n_classified > 0").select(
        "catalog_name",
        "table_rank",
        "guid",
        "schema_name",
        "table_name",
        "n_classified",
        "n_types",
        "n_columns",
    )


def compute_rename_impact(objects: DataFrame, type_definitions: DataFrame) -> DataFrame:
    """Return one row per object and assigned classification renamed in the latest type export."""
    latest_export_id = type_definitions.agg(F.max("export_id")).scalar()
    old_names = get_display_names(
        type_definitions.filter(col("export_id") < latest_export_id)
    )
    new_names = get_display_names(type_definitions)
    renamed = (
        new_names.withColumnRenamed("display_name", "new_display")
        .join(
            old_names.withColumnRenamed("display_name", "old_display"),
            "type_name",
            "left",
        )
        .filter("NOT old_display <=> new_display")
    )
    assignments = _explode_classifications(objects).select(
        *OBJECT_KEY, *NAME_COLUMNS, "type_name"
    )
    return lookup_join(assignments, renamed, ["type_name"], "inner").select(
        *assignments.columns, "old_display", "new_display"
    )


def build_classification_profiles(objects: DataFrame) -> DataFrame:
    """Count objects per catalog and set of `types`, producing far fewer rows than the input."""
    types = sort_array(distinct_types("classifications")).alias("types")
    classified = objects.filter(_IS_CLASSIFIED)
    return classified.groupBy("catalog_name", types).agg(count("*").alias("n_objects"))


def find_classification_ancestors(type_definitions: DataFrame) -> DataFrame:
    """Return every transitive supertype (`family`) of each `type_name`, with its `distance`."""
    parent_edges = get_latest_definitions(type_definitions).selectExpr(
        "name AS source", "explode(super_types) AS target"
    )
    return shortest_distances(parent_edges).toDF("type_name", "family", "distance")


def rollup_by_family(profiles: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Roll up the object counts from `build_classification_profiles` by catalog and family."""
    exploded = profiles.withColumn("type_name", explode("types"))
    direct_memberships = exploded.selectExpr(
        "*", "type_name AS family", "0 AS distance"
    )
    memberships = (
        exploded.join(ancestors, "type_name")
        .unionByName(direct_memberships)
        .groupBy(*profiles.columns, "family")
        .agg(F.min("distance").alias("distance"))
    )
    return memberships.groupBy("catalog_name", "family").agg(
        expr("sum(n_objects) AS n_objects"),
        expr("sum(if(distance = 0, n_objects, 0)) AS n_direct"),
        expr("min(distance) AS min_distance"),
    )


def _explode_classifications(objects: DataFrame) -> DataFrame:
    """Return one row per object and distinct classification `type_name`, excluding endorsements."""
    return explode_non_null(
        objects.filter(_IS_CLASSIFIED), distinct_types("classifications"), "type_name"
    )
