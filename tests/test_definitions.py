"""Tests for table definitions and for executing the generated DDL against the Spark catalog."""

from pyspark.sql import Row

from tagferry import Migration, latest_version, migrate
from tagferry.plans import definitions
from tests import builders as b
from tests.comparing import collect_sorted_rows, read_script

# Synthetic SQL injection payload used to test escaping.
SQL_INJECTION_PAYLOAD = 'x\'; DROP TABLE t; -- \\ "${env:HOME}"\nend'


def test_table_definition_contains_nested_columns(spark, small_catalog, output_dir):
    definitions.table_definitions(spark, small_catalog, output_dir)
    (table,) = latest_version(spark, output_dir).read("definitions").collect()

    assert table.columns == [
        Row("id", "int", None, "", []),
        Row("email", "varchar", 200, "Contact address", ["PII.EMAIL", b.ENDORSEMENT]),
        Row("tier", "int", None, "", [b.ENDORSEMENT]),
    ]


def test_table_without_a_typed_column_is_quarantined(spark, tmp_path, output_dir):
    columns = [
        b.column("a"),
        b.column("b", data_type="varchar"),
        b.column("c", data_type="int"),
    ]
    dumps = [
        b.make_table_dump(0, "typed", columns),
        b.make_table_dump(1, "untyped", columns[:1]),
    ]
    definitions.create_table_ddl(
        spark, b.write_tables(tmp_path, entity_dumps=dumps), output_dir
    )
    results = latest_version(spark, output_dir)

    assert (
        read_script(results) == "CREATE TABLE IF NOT EXISTS typed (b string, c int);\n"
    )
    assert collect_sorted_rows(results.read("rejects")) == [("untyped", "no_columns")]


def test_add_columns_maps_types_and_deduplicates_names_case_insensitively(
    spark, tmp_path
):
    column_types = {
        "Email": "VARCHAR",
        "email": "int",
        "ID": "int",
        "on": "bit",
        "at": "datetime2(3)",
    }
    column_types |= {"sum": "Numeric(9, 2)", "note": "nvarchar(max)"}
    table_schemas = {
        "fine": column_types,
        "place": {"p": "geography"},
        "huge": {"n": "decimal(39,2)"},
    }
    dumps = [
        b.make_table_dump(
            seq,
            table,
            [b.column(name, data_type=data_type) for name, data_type in schema.items()],
        )
        for seq, (table, schema) in enumerate(table_schemas.items())
    ]
    existing_objects = [b.make_address("db", "s", table) for table in table_schemas]
    existing_objects += [b.make_address("db", "s", "fine", "id")]
    input_dir = b.write_tables(
        tmp_path, entity_dumps=dumps, target_objects=existing_objects
    )
    additions_df = definitions.add_missing_columns(spark, input_dir)

    columns_ddl = "`Email` string, `on` boolean, `at` timestamp_ntz, `sum` decimal(9,2), `note` string"
    assert collect_sorted_rows(additions_df, "guid", "status", "statement") == [
        ("fine", "ready", f"ALTER TABLE `db`.`s`.`fine` ADD COLUMNS ({columns_ddl});"),
        ("huge", "unsupported_type", None),
        ("place", "unsupported_type", None),
    ]


def test_ready_add_columns_statements_for_sample_are_valid_sql(spark, sample_catalog):
    ready_df = definitions.add_missing_columns(spark, sample_catalog).filter(
        "status = 'ready'"
    )
    parser = spark._jsparkSession.sessionState().sqlParser()
    assert (
        len(
            [
                parser.parsePlan(statement)
                for (statement,) in collect_sorted_rows(ready_df, "statement")
            ]
        )
        > 250
    )


def test_plans_table_renames_from_path_history(spark, tmp_path, output_dir):
    path_histories = {
        "twice": ["s/first", "s/sec`ond", "s/unknown", "s/SEC`OND"],
        "known": ["s/first", "s/kept"],
        "evicted": ["s/kept", "s/elsewhere"],
        "left": ["s/shared", "s/left"],
        "right": ["s/shared", "s/right"],
        "moved": ["s/moved", "other/moved"],
        "hostile": ["s/plain", "s/${x}"],
        "new": ["s/new"],
    }
    snapshots = [
        (guid, path) for guid, paths in path_histories.items() for path in paths
    ]
    dumps = [
        b.make_table_dump(seq, guid, name=path.partition("/")[2], path=f"db/{path}")
        for seq, (guid, path) in enumerate(snapshots)
    ]
    existing_objects = [
        b.make_address("db", "s", name)
        for name in "first sec`ond kept shared moved plain".split()
    ]
    input_dir = b.write_tables(
        tmp_path, entity_dumps=dumps * 2, target_objects=existing_objects
    )
    renames_df = definitions.follow_table_renames(spark, input_dir, output_dir)

    assert collect_sorted_rows(renames_df, "guid", "old_table", "status") == [
        ("evicted", "kept", "in_use"),
        ("hostile", "plain", "unsafe_text"),
        ("left", "shared", "ambiguous"),
        ("moved", "moved", "other_schema"),
        ("right", "shared", "ambiguous"),
        ("twice", "sec`ond", "ready"),
    ]
    expected = "ALTER TABLE `db`.`s`.`sec``ond` RENAME TO `db`.`s`.`SEC``OND`;\n"
    assert read_script(latest_version(spark, output_dir)) == expected


def test_escaped_ddl_creates_table_with_comments(spark, tmp_path, output_dir):
    """Execute every statement except SET TAGS, which the Spark catalog does not support."""
    name_parts = ("spark_catalog", "migrated", "t")
    columns = [
        b.column("id", data_type="int"),
        b.column("odd `name`", data_type="varchar", description=SQL_INJECTION_PAYLOAD),
    ]

    def write_export(n_columns: int, *existing_objects: tuple) -> str:
        attributes = {
            "path": "/".join(name_parts),
            "description": SQL_INJECTION_PAYLOAD,
        }
        return b.write_tables(
            tmp_path / f"export-{n_columns}",
            search_hits=[b.make_hit(0, "t")],
            entity_dumps=[b.make_table_dump(0, "t", columns[:n_columns], **attributes)],
            target_objects=[
                b.make_address(*address)
                for address in (name_parts[:1], *existing_objects)
            ],
        )

    initial_dir = write_export(1)
    updated_dir = write_export(2, name_parts[:2], name_parts, (*name_parts, "ID"))
    migration_df = migrate(spark, updated_dir, Migration(), output_dir).read(
        "statements"
    )
    for statements_df in (
        definitions.create_missing_namespaces(spark, initial_dir),
        definitions.create_missing_tables(spark, initial_dir),
        definitions.add_missing_columns(spark, updated_dir),
        migration_df.filter("statement NOT LIKE '%SET TAGS%'"),
    ):
        for (statement,) in collect_sorted_rows(statements_df, "statement"):
            spark.sql(statement)

    assert spark.catalog.getTable("migrated.t").description == SQL_INJECTION_PAYLOAD
    actual_columns = [
        (c.name, c.dataType, c.description)
        for c in spark.catalog.listColumns("migrated.t")
    ]
    assert actual_columns == [
        ("id", "int", None),
        ("odd `name`", "string", SQL_INJECTION_PAYLOAD),
    ]
