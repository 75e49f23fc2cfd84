"""Tests for what a single-root migration writes, skips and leaves unchanged."""

from dataclasses import replace
from pathlib import Path

import pytest

from tagferry import (
    EXECUTE_MODE,
    Inputs,
    Migration,
    SourceTypes,
    latest_version,
    migrate,
)
from tagferry.model import ITEM_KEY, PLAN_ORDER
from tagferry.operators.state import all_items
from tagferry.sources.outputs import OutputVersion
from tests import builders as b
from tests.comparing import collect_sorted_rows, run_spec, read_script
from tests.small_catalog import ROOT

EXECUTE_MIGRATION = Migration(ROOT, mode=EXECUTE_MODE)


def read_expected_script(style: str) -> str:
    return Path(__file__).with_name("scripts").joinpath(f"{style}.sql").read_text()


def collect_state(results: OutputVersion) -> list[tuple]:
    items = all_items(results.read("target_tags"), results.read("target_comments"))
    return collect_sorted_rows(items, *ITEM_KEY, "value")


def test_script_part_files_preserve_plan_order(
    spark, configure, sample_catalog, output_dir
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    results = migrate(
        spark, sample_catalog, Migration(b.HOST, style="compat"), output_dir
    )

    expected = run_spec("migrate_root_dry_run", sample_catalog)
    ordered = expected.sort_by([(name, "ascending") for name in PLAN_ORDER])[
        "statement"
    ]
    assert len(list(Path(results.path("script")).glob("part-*"))) > 1
    assert read_script(results) == "".join(
        f"{statement}\n" for statement in ordered.to_pylist()
    )


def test_unsupported_hits_and_rejects_are_written_separately(
    spark, small_catalog, output_dir
):
    results = migrate(
        spark, small_catalog, Migration(b.HOST, [b.TABLE, "sql_view"]), output_dir
    )

    unsupported_rows = collect_sorted_rows(results.read("unsupported"), "id", "message")
    assert unsupported_rows == [("vw1", "Unsupported Entity Type found --> sql_view")]
    assert collect_sorted_rows(results.read("rejects"), "hit_seq", "reason") == [
        (5, "missing_entity")
    ]
    assert set(collect_sorted_rows(results.read("statements"), "hit_seq")) == {(3,)}


def test_allowed_types_string_matches_by_substring(spark, tmp_path, output_dir):
    entity_types = [b.TABLE, "sql_table", b.SCHEMA, None]
    source = b.write_tables(
        tmp_path,
        search_hits=[
            b.make_hit(seq, "t", entity_type)
            for seq, entity_type in enumerate(entity_types)
        ],
        entity_dumps=[b.make_table_dump(0, "t", database="db")],
    )
    results = migrate(
        spark, source, Migration(allowed_types=f"only {b.TABLE}"), output_dir
    )

    assert set(collect_sorted_rows(results.read("statements"), "hit_seq")) == {(0,)}
    assert collect_sorted_rows(results.read("unsupported"), "entity_type") == [
        ("sql_table",)
    ]


@pytest.mark.parametrize("mode", [None, "Execute Statements"])
def test_any_mode_other_than_execute_mode_is_a_dry_run(
    spark, small_catalog, output_dir, mode
):
    results = migrate(
        spark, small_catalog, replace(EXECUTE_MIGRATION, mode=mode), output_dir
    )
    assert results.names() == [
        "rejects",
        "script",
        "statements",
        "unsafe",
        "unsupported",
    ]


def test_failed_execution_preserves_state_and_can_be_retried(
    spark, small_catalog, output_dir, monkeypatch
):
    first = migrate(spark, small_catalog, EXECUTE_MIGRATION, output_dir)
    inputs = Inputs(small_catalog).updated_by(first)

    def raise_storage_error(*_):
        raise OSError("the storage is gone")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is gone"
    ):
        patch.setattr(OutputVersion, "write_script", raise_storage_error)
        migrate(spark, inputs, EXECUTE_MIGRATION, output_dir)
    assert latest_version(spark, output_dir) == first

    second = migrate(spark, inputs, EXECUTE_MIGRATION, output_dir)
    assert latest_version(spark, output_dir) == second != first
    assert collect_state(second) == collect_state(first)
    assert read_script(second) == read_script(first)


def test_unquotable_object_is_neither_scripted_nor_applied(spark, tmp_path, output_dir):
    # The malicious table name is synthetic test data.
    source = b.write_tables(
        tmp_path,
        search_hits=[b.make_hit(0, "good"), b.make_hit(1, "bad")],
        entity_dumps=[
            b.make_table_dump(0, "good"),
            b.make_table_dump(1, "bad", name="${env:HOME}"),
        ],
    )
    results = migrate(spark, source, Migration(mode=EXECUTE_MODE), output_dir)

    assert "${" not in read_script(results)
    assert set(collect_sorted_rows(results.read("unsafe"), "hit_seq", "reason")) == {
        (1, "unsafe_text")
    }
    assert collect_sorted_rows(results.read("target_comments"), "table_name") == [
        ("good",)
    ]


def test_supports_custom_source_types(spark, tmp_path, output_dir):
    table = b.make_entity("t", "lake_table", "t", path="lake/c/s/t", references=["f"])
    field = b.make_entity("f", "lake_field", "f", classes=[b.classified("APPROVED")])
    catalog_dir = b.write_tables(
        tmp_path,
        search_hits=[b.make_hit(0, "t", "lake_table")],
        entity_dumps=[b.make_dump(0, table, {"f": field})],
    )
    types = SourceTypes(table="lake_table", column="lake_field", endorsement="APPROVED")
    results = migrate(spark, Inputs(catalog_dir, types=types), Migration(), output_dir)

    assert (
        "ALTER TABLE `c`.`s`.`t` ALTER COLUMN `f` SET TAGS ('Certified');"
        in read_script(results)
    )


def test_invalid_options_raise_value_error():
    with pytest.raises(ValueError, match="Unknown style"):
        Migration(style="save")
    with pytest.raises(ValueError, match="Unknown tables"):
        Inputs("exports", paths={"hits": "elsewhere"})
