"""Ingest raw export lines, which may include truncated records and error pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    concat,
    count_if,
    explode,
    expr,
    get,
    lit,
    map_filter,
    map_keys,
    max_by,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from tagferry.functions.collections import concat_arrays, size_or_zero
from tagferry.model import FETCH_ORDER
from tagferry.operators.entities import flatten_dumps, with_guid
from tagferry.operators.grouping import latest_per_key
from tagferry.operators.joins import lookup_join
from tagferry.operators.windows import with_row_number
from tagferry.sources.json_files import parse_bodies, parse_untyped_bodies
from tagferry.sources.schemas import DUMP_SCHEMA, HIT, TEXT, build_struct

_LINE_COLUMNS = ("line_id", "written_at", "kind", "body")
_GENERIC_OBJECT_TYPE = MapType(TEXT, TEXT)


def parse_hit_lines(export_lines: DataFrame) -> DataFrame:
    """Parse and deduplicate hit lines, adding a `status` of 'ok', 'incomplete' or 'corrupt'."""
    status = """
        CASE
            WHEN document IS NULL THEN 'corrupt'
            WHEN document.id IS NULL
                OR document.qualifiedName IS NULL
                OR document.entityType IS NULL THEN 'incomplete'
            ELSE 'ok'
        END AS status
    """
    return _with_status(parse_bodies(_filter_by_kind(export_lines, "hit"), HIT), status)


def parse_entity_lines(export_lines: DataFrame) -> DataFrame:
    """Parse and deduplicate entity lines, adding a `status` of 'ok', 'no_entity' or 'corrupt'."""
    status = """
        CASE
            WHEN document IS NULL THEN 'corrupt'
            WHEN get(document.entities, 0).guid IS NULL THEN 'no_entity'
            ELSE 'ok'
        END AS status
    """
    return _with_status(
        parse_bodies(_filter_by_kind(export_lines, "entity"), DUMP_SCHEMA), status
    )


def filter_invalid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines whose status is not 'ok', with their raw text and the `reason`."""
    return parsed_lines.filter("status != 'ok'").selectExpr(
        *_LINE_COLUMNS, "status AS reason"
    )


def as_search_hits(hit_lines: DataFrame) -> DataFrame:
    """Convert non-corrupt hit lines to the `search_hits` schema."""
    return hit_lines.filter("status != 'corrupt'").selectExpr(
        "line_id AS hit_seq", "written_at AS found_at", *HIT.fieldNames()
    )


def as_entity_dumps(entity_lines: DataFrame) -> DataFrame:
    """Convert valid entity lines to the `entity_dumps` schema.

    Lines do not record which crawl produced them, so `crawl_root` is the database prefix of the
    entity's path, or '' if the entity has no path.
    """
    root = "coalesce(substring_index(entities[0].attributes.qualifiedName, '/', 4), '')"
    return entity_lines.filter("status = 'ok'").selectExpr(
        "line_id AS dump_seq",
        "written_at AS fetched_at",
        f"{root} AS crawl_root",
        *DUMP_SCHEMA.names,
    )


def describe_hit_lines(hit_lines: DataFrame) -> DataFrame:
    """Return the status and fields of each parsed hit line, without its raw text."""
    return hit_lines.selectExpr(
        "line_id",
        "status",
        "id",
        "qualifiedName AS qualified_name",
        "entityType AS entity_type",
    )


def describe_entity_lines(entity_lines: DataFrame) -> DataFrame:
    """Summarize each parsed entity line. Entity fields are null unless the status is 'ok'."""
    entity = get("entities", 0)
    fields = {
        "guid": entity["guid"],
        "type_name": entity["typeName"],
        "name": entity["attributes"]["name"],
        "description": entity["attributes"]["userDescription"],
        "n_labels": size_or_zero(entity["labels"]),
        "n_classifications": size_or_zero(entity["classifications"]),
        "n_references": size_or_zero(entity["relationshipAttributes"]["columns"]),
        "n_referred": size_or_zero("referredEntities"),
    }
    is_ok = col("status") == "ok"
    return entity_lines.select(
        "line_id",
        "status",
        *(when(is_ok, value).alias(name) for name, value in fields.items()),
    )


def merge_dumps(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert whole dumps by guid, keeping the latest and reporting the `action`. Incoming wins ties.

    Incoming dumps are renumbered in order after the highest existing `dump_seq`, so sequence numbers
    stay unique. A dump that replaces one with the same `fetched_at` inherits its number, which makes
    the merge idempotent. An existing guid keeps its `crawl_root`.
    """
    max_seq = existing.agg(F.max("dump_seq")).first()[0] or 0
    offsets = with_row_number(incoming.select("dump_seq"), ["dump_seq"], "place")
    renumbered = incoming.join(offsets, "dump_seq").withColumn(
        "dump_seq", col("place") + max_seq
    )
    columns = (*FETCH_ORDER, "crawl_root", *DUMP_SCHEMA.names)
    combined = existing.selectExpr(*columns, "false AS is_incoming").union(
        renumbered.selectExpr(*columns, "true")
    )
    precedence = struct("fetched_at", "is_incoming", "dump_seq")
    existing_metadata = when(~col("is_incoming"), struct(*FETCH_ORDER, "crawl_root"))
    latest_dumps = (
        with_guid(combined)
        .filter("guid IS NOT NULL")
        .groupBy("guid")
        .agg(
            max_by(struct(*columns, "is_incoming"), precedence).alias("winner"),
            F.max(existing_metadata).alias("held"),
            bool_or("is_incoming").alias("has_incoming"),
        )
    )
    action = """
        CASE
            WHEN held IS NULL THEN 'inserted'
            WHEN winner.is_incoming THEN 'updated'
            ELSE if(has_incoming, 'stale', 'kept')
        END AS action
    """
    return latest_dumps.selectExpr(
        "guid",
        action,
        "coalesce(held.crawl_root, winner.crawl_root) AS crawl_root",
        "if(held.fetched_at = winner.fetched_at, held.dump_seq, winner.dump_seq) AS dump_seq",
        *(f"winner.{name}" for name in ("fetched_at", *DUMP_SCHEMA.names)),
    )


def describe_merge(merged: DataFrame) -> DataFrame:
    """Return one flat summary row for each result of `merge_dumps`."""
    return flatten_dumps(merged).selectExpr(
        "guid",
        "action",
        "fetched_at AS as_of",
        "name",
        "raw_description AS description",
        "n_references",
    )


def profile_fields(export_lines: DataFrame) -> DataFrame:
    """Count, by entity type, the lines in which each JSON key has a value, is null or is missing.

    Entities are parsed as maps, so keys outside the fixed schema are included. Lines are counted
    regardless of their length or nesting depth.
    """
    deduplicated = _filter_by_kind(export_lines, "entity").dropDuplicates(["line_id"])
    lines = parse_untyped_bodies(
        deduplicated, build_struct(entities=ArrayType(_GENERIC_OBJECT_TYPE))
    )
    entity = get("document.entities", 0)
    typed_entities = lines.filter(entity["typeName"].isNotNull()).select(
        entity.alias("entity"),
        concat(lit('{"attributes":'), entity["attributes"], lit("}")).alias("body"),
    )
    entities = parse_bodies(
        typed_entities, build_struct(attributes=_GENERIC_OBJECT_TYPE)
    ).selectExpr("entity.typeName AS type_name", "entity", "document.attributes")

    def get_field_paths(entity_map: Column, attributes: Column) -> Column:
        nested = transform(
            map_keys(attributes), lambda k: concat(lit("attributes."), k)
        )
        return array_distinct(concat_arrays(map_keys(entity_map), nested))

    maps = col("entity"), col("attributes")
    non_null_maps = (
        map_filter(map_col, lambda _, value: value.isNotNull()) for map_col in maps
    )
    has_value = expr("array_contains(valued, field)")
    counts = (
        entities.withColumn("valued", get_field_paths(*non_null_maps))
        .select("type_name", "valued", explode(get_field_paths(*maps)).alias("field"))
        .groupBy("type_name", "field")
        .agg(count_if(has_value).alias("n_value"), count_if(~has_value).alias("n_null"))
    )
    # Every counted line has a typeName key, so a type's highest key count equals its line count.
    totals = counts.groupBy("type_name").agg(expr("max(n_value + n_null) AS n_lines"))
    return lookup_join(counts, totals, ["type_name"]).selectExpr(
        *counts.columns, "n_lines - n_value - n_null AS n_missing"
    )


def _with_status(parsed: DataFrame, status: str) -> DataFrame:
    """Add the status, flatten the document and deduplicate. Only invalid lines keep raw text."""
    lines = parsed.selectExpr(*_LINE_COLUMNS, status, "document.*")
    pruned = lines.withColumn("body", expr("if(status = 'ok', NULL, body)"))
    return latest_per_key(pruned, ["line_id"], ["written_at"])


def _filter_by_kind(export_lines: DataFrame, kind: str) -> DataFrame:
    return export_lines.filter(col("kind") == kind)
