"""Tests for partitioning a script into lanes that run in parallel sessions."""

import random
from collections import Counter
from pathlib import Path

import pytest

from tagferry import JOBS, latest_version
from tagferry.model import PLAN_ORDER
from tagferry.operators.lanes import assign_lanes
from tests.comparing import collect_sorted_rows, run_spec

STATEMENTS_SCHEMA = """
    catalog_name string, schema_name string, table_name string, phase int, hit_seq bigint, step int,
    col_pos int, sub_step int, item_pos int, statement string
"""


def get_unit_key(address: dict) -> tuple:
    names = (address[name] for name in ("catalog_name", "schema_name", "table_name"))
    return tuple(None if name is None else name.encode().lower() for name in names)


def create_statements_df(spark, table_names: list[str]):
    rows = [
        ("db", "s", name, 1, seq, 0, 0, 0, 0, name)
        for seq, name in enumerate(table_names)
    ]
    return spark.createDataFrame(
        random.Random(0).sample(rows, len(rows)), STATEMENTS_SCHEMA
    )


@pytest.mark.parametrize("catalog", ["sample_catalog", "dirty_catalog"])
def test_safe_script_is_balanced_across_lanes(spark, request, output_dir, catalog):
    catalog_dir = request.getfixturevalue(catalog)
    schedule = JOBS["schedule_parallel_execution"](spark, catalog_dir, output_dir)
    rows = collect_sorted_rows(schedule)
    serial_rows = run_spec("migrate_root_safe_script", catalog_dir).to_pylist()
    assert sorted(row[2:] for row in rows) == sorted(
        tuple(row.values()) for row in serial_rows
    )

    changes = run_spec("planned_changes", catalog_dir).to_pylist()
    unit_keys = {
        tuple(change[name] for name in PLAN_ORDER): get_unit_key(change["address"])
        for change in changes
    }
    unit_sizes = Counter(unit_keys[row[2:-1]] for row in rows)
    assert len({(unit_keys[row[2:-1]], row[0]) for row in rows}) == len(unit_sizes)
    lanes = [[row for row in rows if row[0] == lane] for lane in range(16)]
    assert max(map(len, lanes)) - min(map(len, lanes)) <= max(unit_sizes.values())

    script_dir = Path(latest_version(spark, output_dir).path("script"))
    for lane, lane_rows in enumerate(lanes):
        assert [row[1] for row in lane_rows] == list(range(1, len(lane_rows) + 1))
        assert [row[2:] for row in lane_rows] == sorted(row[2:] for row in lane_rows)
        lane_script = b"".join(
            map(Path.read_bytes, sorted(script_dir.glob(f"lane={lane}/part-*")))
        ).decode()
        assert lane_script == "".join(f"{row[-1]}\n" for row in lane_rows)


def test_skewed_table_gets_dedicated_lane_regardless_of_row_order(spark, request):
    table_names = ["hot", "HOT"] * 150 + [f"t{n % 60}" for n in range(600)]
    statements = create_statements_df(spark, table_names)
    schedule = collect_sorted_rows(assign_lanes(statements, 4))

    assert Counter(lane for lane, *_ in schedule) == {0: 300, 1: 200, 2: 200, 3: 200}
    assert {row[-1] for row in schedule if row[0] == 0} == {"hot", "HOT"}
    request.getfixturevalue("everything_is_large")
    assert collect_sorted_rows(assign_lanes(statements.repartition(3), 4)) == schedule


def test_assign_lanes_edge_cases(spark):
    statements = create_statements_df(spark, ["a", "b", "b"])
    assert collect_sorted_rows(assign_lanes(statements, 5), "lane", "statement") == [
        (0, "b"),
        (0, "b"),
        (1, "a"),
    ]
    assert collect_sorted_rows(assign_lanes(statements, 1), "lane", "statement_no") == [
        (0, 1),
        (0, 2),
        (0, 3),
    ]
    assert assign_lanes(create_statements_df(spark, []), 3).isEmpty()
    with pytest.raises(ValueError):
        assign_lanes(statements, 0)
