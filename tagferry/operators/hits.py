"""Filter and route search hits, and join them to their entities."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, contains, count, lit, struct, when

from tagferry.functions import paths
from tagferry.functions.addresses import level_for_type
from tagferry.functions.collections import size_or_zero
from tagferry.model import DEFAULT_TYPES, FETCH_ORDER, UNSUPPORTED_NOTICE, SourceTypes
from tagferry.operators.entities import deduplicate_fetches, with_guid
from tagferry.operators.joins import lookup_join, salted_join
from tagferry.operators.membership import bloom_prefilter

# The hit types that a run accepts. A collection allows exactly its members, a string allows any
# type that is a substring of it, and None allows all types that have a handler.
AllowedTypes = Collection[str] | str | None

# Hits per salt bucket. Kept low because each table hit explodes into one row per column.
HITS_PER_PIECE = 500


def filter_by_root(hits: DataFrame, root: str | None) -> DataFrame:
    """Keep the hits under `root`. Pass None to skip filtering for an already scoped export."""
    return (
        hits
        if root is None
        else hits.filter(paths.is_under(col("qualifiedName"), root))
    )


def route(
    hits: DataFrame,
    allowed_types: AllowedTypes = None,
    types: SourceTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Add each hit's `outcome` and, for 'routed' hits, the `level` that handles it.

    Allowed types without a handler are marked 'unsupported'; disallowed types are marked 'dropped'.
    """
    if isinstance(allowed_types, str):
        is_allowed = contains(lit(allowed_types), "entityType")
    else:
        type_names = types.levels if allowed_types is None else allowed_types
        is_allowed = col("entityType").isin(list(type_names))
    level = when(is_allowed, level_for_type("entityType", types))
    outcome = (
        when(level.isNotNull(), "routed")
        .when(is_allowed, "unsupported")
        .otherwise("dropped")
    )
    return hits.withColumns({"outcome": outcome, "level": level})


def get_routed_types(
    allowed_types: AllowedTypes, types: SourceTypes = DEFAULT_TYPES
) -> list[str]:
    """Return the types that are allowed and have a handler."""
    return [
        name for name in types.levels if allowed_types is None or name in allowed_types
    ]


def routed_hits(
    hits: DataFrame,
    allowed_types: AllowedTypes = None,
    types: SourceTypes = DEFAULT_TYPES,
) -> DataFrame:
    """Return only the hits that `route` assigns a `level`, using predicate pushdown."""
    filtered = hits.filter(
        col("entityType").isin(get_routed_types(allowed_types, types))
    )
    return filtered.withColumn("level", level_for_type("entityType", types))


def build_unsupported_notices(hits: DataFrame, *id_columns: str) -> DataFrame:
    """Build one notice for each hit whose outcome is 'unsupported'."""
    return hits.filter("outcome = 'unsupported'").select(
        *id_columns,
        col("entityType").alias("entity_type"),
        concat(lit(UNSUPPORTED_NOTICE), "entityType").alias("message"),
    )


def prune_dumps(dumps: DataFrame, hits: DataFrame) -> DataFrame:
    """Prefilter dumps with a Bloom filter on hit ids to shuffle less. False positives may remain."""
    return bloom_prefilter(with_guid(dumps), col("guid"), hits.select("id"))


def resolve_entities(routed: DataFrame, entities: DataFrame) -> DataFrame:
    """Left join routed hits to current entities. Unmatched hits get null `guid` and entity fields."""
    routed = routed.selectExpr("hit_seq", "id", "level")
    resolved = salted_join(
        routed.filter("id IS NOT NULL"),
        entities.selectExpr("guid AS id", "*"),
        "id",
        split_left_by="hit_seq",
        how="left",
        piece_rows=HITS_PER_PIECE,
    )
    # Hits with a null id bypass the join to avoid skew on the null key.
    return resolved.unionByName(routed.filter("id IS NULL"), allowMissingColumns=True)


def build_match_report(routed: DataFrame, headers: DataFrame) -> DataFrame:
    """Compare each routed hit with its latest dump and report the match status and dump count."""
    latest_dump = F.max(struct(*FETCH_ORDER, "own_type", "name", "qualified_name"))
    dumps_by_id = (
        deduplicate_fetches(headers)
        .groupBy(col("guid").alias("id"))
        .agg(latest_dump.alias("dump"), count("*").alias("n_dumps"))
    )
    status = """
        CASE
            WHEN dump IS NULL THEN 'missing'
            WHEN dump.own_type = entityType THEN 'ok'
            ELSE 'other_type'
        END AS status
    """
    return lookup_join(routed, dumps_by_id, ["id"]).selectExpr(
        "hit_seq",
        "id",
        status,
        "dump.dump_seq",
        "dump.name",
        "coalesce(n_dumps, 0) AS n_dumps",
        "if(dump IS NULL, NULL, NOT qualifiedName <=> dump.qualified_name) AS path_differs",
    )


def parse_table_paths(table_hits: DataFrame) -> DataFrame:
    """Parse the catalog and schema names from each table hit's path."""
    catalog = paths.catalog_segment("qualifiedName")
    schema = when(catalog.isNotNull(), paths.schema_segment("qualifiedName"))
    return table_hits.select(
        "hit_seq",
        size_or_zero(paths.split_path("qualifiedName")).alias("n_segments"),
        when(catalog.isNull(), "bad_qualified_name").otherwise("ok").alias("status"),
        catalog.alias("catalog_name"),
        schema.alias("schema_name"),
        concat(catalog, lit("."), schema).alias("catalog_schema"),
    )
