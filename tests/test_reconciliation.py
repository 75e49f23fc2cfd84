"""Tests for propagating renames and moves, and reconciling a drifted target with the source."""

import pytest

from tagferry import JOBS, latest_version
from tests import builders as b
from tests.comparing import collect_sorted_rows, read_script


def columns(*names: str) -> list[dict]:
    """Build columns with position-based GUIDs, so a new name at the same position is a rename."""
    return [
        b.make_entity(f"c{i}", b.COLUMN, name, data_type="int")
        for i, name in enumerate(names)
    ]


def make_target_table_rows(name: str, *column_names: str) -> list[dict]:
    column_rows = [
        b.make_address("db", "s", name, column, data_type="int")
        for column in column_names
    ]
    return [b.make_address("db", "s", name), *column_rows]


@pytest.fixture
def drifted(tmp_path) -> str:
    """Catalog with a renamed table and column, a table moved to a new schema, and a new table."""
    stale_tag = b.make_address("db", "s", "old", "a", tag_key="stale")
    return b.write_tables(
        tmp_path,
        search_hits=[b.make_hit(0, "renamed"), b.make_hit(1, "blank")],
        entity_dumps=[
            b.make_table_dump(7, "renamed", columns("a"), name="old"),
            b.make_table_dump(8, "moved", columns("kept", "dropped")),
        ],
        recrawl_dumps=[
            b.make_table_dump(0, "renamed", columns("b", "added"), labels=["gold"]),
            b.make_table_dump(
                1, "moved", columns("kept"), path="h/db/far/moved", labels=["new"]
            ),
            b.make_table_dump(2, "fresh", columns("id")),
            b.make_table_dump(3, "blank", columns("")),
        ],
        target_objects=[
            *(b.make_address("db"), b.make_address("db", "s")),
            *make_target_table_rows("old", "a"),
            *make_target_table_rows("moved", "kept", "dropped"),
        ],
        target_tags=[
            stale_tag,
            b.make_address("db", "s", "old", "a", tag_key="by hand"),
            b.make_address("db", "s", "renamed", tag_key="gold"),
            b.make_address("db", "s", "moved", tag_key="new", tag_value="overwritten"),
            b.make_address("db", "s", "moved", "dropped", tag_key="lost"),
        ],
        target_comments=[
            b.make_address("db", "s", "moved", "kept", comment="it's kept")
        ],
        target_tag_log=[
            stale_tag | {"write_id": 0, "set_at": b.START, "set_by": "migration"}
        ],
    )


MOVE_STATEMENTS = [
    "CREATE TABLE IF NOT EXISTS `db`.`far`.`moved` (`kept` int);",
    "COMMENT ON TABLE `db`.`far`.`moved` IS '';",
    "ALTER TABLE `db`.`far`.`moved` SET TAGS ('classifications' = '','new');",
    r"ALTER TABLE `db`.`far`.`moved` ALTER COLUMN `kept` COMMENT 'it\'s kept';",
]


def test_column_rename_statuses(spark, tmp_path):
    old_names = (
        "plain",
        "taken",
        "left",
        "right",
        "reused",
        "other",
        "m1",
        "m2",
        "risky",
        "first",
    )
    new_names = (
        "pl`in",
        "own",
        "right",
        "left",
        "fresh",
        "reused",
        "merged",
        "merged",
        "${x}",
        "third",
    )
    dumps = [
        b.make_table_dump(0, "t", columns(*old_names), name="elsewhere"),
        b.make_table_dump(1, "t", columns(*old_names[:-1], "second")),
        b.make_table_dump(2, "t", columns(*new_names)),
    ]
    b.write_file(tmp_path / "entity_dumps.parquet", "entity_dumps", dumps)
    target_objects = make_target_table_rows("t", *old_names, "own", "second")
    b.write_file(tmp_path / "target_objects.parquet", "target_objects", target_objects)
    renames_df = JOBS["follow_column_renames"](spark, tmp_path)

    assert [
        row[1:]
        for row in collect_sorted_rows(renames_df, "column_guid", "old_name", "status")
    ] == [
        ("plain", "ready"),
        *((name, "name_taken") for name in ("taken", "left", "right")),
        ("reused", "in_use"),
        ("other", "name_taken"),
        ("m1", "ambiguous"),
        ("m2", "ambiguous"),
        ("risky", "unsafe_text"),
        ("second", "ready"),
    ]
    statement = "ALTER TABLE `db`.`s`.`t` RENAME COLUMN `plain` TO `pl``in`;"
    assert (statement,) in collect_sorted_rows(renames_df, "statement")


def test_moved_table_is_created_before_tagging(spark, drifted, output_dir):
    JOBS["move_renamed_tables"](spark, drifted, output_dir)
    results = latest_version(spark, output_dir)

    assert read_script(results).splitlines() == MOVE_STATEMENTS
    assert collect_sorted_rows(results.read("stranded")) == [
        ("moved", "db", "s", "moved", "dropped", "tag", "lost", None)
    ]
