"""Expand flat entities into one row per catalog, schema, table and column, with its target address.

*Source objects* are all objects in the dumps, regardless of the search results. *Assets* are the
objects that hits resolve to. They appear once per hit, at the level given by the hit's type.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tagferry.functions import paths
from tagferry.functions.text import strip_html
from tagferry.operators.entities import ENTITY_DETAILS

# Only table hits require the entity's own level to match the hit's.
LEVELS_MATCH = "(level != 'table' OR own_level <=> 'table')"


def source_containers(entities: DataFrame) -> DataFrame:
    """Return the source catalogs, schemas and tables, with `columns` still nested."""
    return _drop_incomplete(
        with_address(entities.selectExpr("*", "own_level AS level"))
    )


def source_tables(entities: DataFrame) -> DataFrame:
    """Return the source tables, with unnamed columns removed from `columns`."""
    tables = source_containers(entities).filter("level = 'table'")
    return tables.withColumn(
        "columns", expr("filter(columns, c -> c.column_name IS NOT NULL)")
    )


def source_objects(entities: DataFrame) -> DataFrame:
    """Return all source objects, keyed by `guid` (the table's, for a column), level and `col_pos`."""
    return _drop_unnamed_columns(explode_columns(source_containers(entities)))


def extract_hit_assets(resolved_hits: DataFrame) -> DataFrame:
    """Return all assets, keyed by `hit_seq`, level and `col_pos`."""
    return _drop_unnamed_columns(explode_columns(_extract_containers(resolved_hits)))


def extract_container_assets(resolved_hits: DataFrame) -> DataFrame:
    """Return the catalog, schema and table assets without reading the nested `columns`."""
    containers = _extract_containers(resolved_hits).drop("columns")
    assets = containers.selectExpr("*", "0 AS col_pos", "string(NULL) AS column_name")
    return assets.withColumn("description", _description())


def with_address(entities: DataFrame) -> DataFrame:
    """Add each entity's catalog, schema and table name, derived according to its `level`.

    Each level takes its catalog name from a different field. These fields are not reconciled.
    """
    return entities.withColumns(_address_names())


def explode_columns(containers: DataFrame) -> DataFrame:
    """Return one row per container and one per table column, including unnamed columns.

    Also adds `description`, which is `raw_description` with HTML stripped. Detail fields that were
    not read from the dumps are null on column rows.
    """
    fields = containers.schema["columns"].dataType.elementType.fieldNames()
    container_values = {"col_pos": "0", **{name: name for name in ENTITY_DETAILS}}
    container_fields = ", ".join(
        f"{container_values.get(name, 'NULL')} AS {name}" for name in fields
    )
    table_columns = "if(level = 'table' AND columns IS NOT NULL, columns, array())"
    exploded = containers.selectExpr(
        "*",
        f"posexplode(concat(array(struct({container_fields})), {table_columns})) AS (part_no, part)",
    )
    replaced_columns = ("level", "columns", *ENTITY_DETAILS)
    missing_fields = (name for name in ENTITY_DETAILS if name not in fields)
    return exploded.selectExpr(
        *(name for name in containers.columns if name not in replaced_columns),
        *(f"if(part_no = 0, {name}, NULL) AS {name}" for name in missing_fields),
        "if(part_no = 0, level, 'column') AS level",
        "part.*",
    ).withColumn("description", _description())


def _extract_containers(resolved_hits: DataFrame) -> DataFrame:
    return _drop_incomplete(with_address(resolved_hits.filter(LEVELS_MATCH)))


def _drop_incomplete(containers: DataFrame) -> DataFrame:
    return containers.filter("name IS NOT NULL AND catalog_name IS NOT NULL")


def _drop_unnamed_columns(objects: DataFrame) -> DataFrame:
    return objects.filter("level != 'column' OR column_name IS NOT NULL")


@cache
def _description() -> Column:
    return strip_html("raw_description")


@cache
def _address_names() -> dict[str, Column]:
    level, name = col("level"), col("name")
    is_schema = level == "schema"
    is_table = level == "table"
    catalog = (
        when(level == "catalog", name)
        .when(is_schema, col("database_name"))
        .when(is_table, paths.catalog_segment("qualified_name"))
    )
    schema = when(is_schema, name).when(
        is_table, paths.schema_segment("qualified_name")
    )
    return {
        "catalog_name": catalog,
        "schema_name": schema,
        "table_name": when(is_table, name),
    }
