"""Tests for the physical plan properties needed to scale to large exports."""

import re

import pytest

from tagferry import JOBS
from tagferry.plans.exports import Exports
from tagferry.streaming.tables import BatchLog
from tests import builders as b


@pytest.fixture
def plan_of(configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "5000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def find_table_scan(table: str, plan: str) -> str:
    (scan,) = re.findall(rf"FileScan .*/{table}\.parquet.*", plan)
    return scan


def test_planning_scans_and_shuffles_each_table_once(spark, small_catalog, plan_of):
    plan = plan_of(Exports(spark, small_catalog).writes())

    assert plan.count("FileScan") == plan.count("Exchange") == 2
    assert not re.search("Python|Arrow|Broadcast|Cartesian|SinglePartition", plan)


def test_root_and_type_filters_are_pushed_down(spark, small_catalog, plan_of):
    scan = find_table_scan(
        "search_hits", plan_of(Exports(spark, small_catalog, b.HOST).routed_hits())
    )

    assert f"StringStartsWith(qualifiedName,{b.HOST}/)" in scan
    assert "In(entityType" in scan


def test_dumps_outside_root_are_filtered_before_shuffle(spark, small_catalog, plan_of):
    plan = plan_of(Exports(spark, small_catalog, b.HOST).resolved_hits())
    assert plan.index("Exchange hashpartitioning(guid") < plan.index(
        "BroadcastHashJoin"
    )


def test_micro_batch_joins_only_matching_dumps_and_caches_result(
    spark, small_catalog, plan_of, monkeypatch
):
    plans, original_append = [], BatchLog.append

    def explain_and_append(log, batch_id, **tables):
        plans.extend(map(plan_of, tables.values()))
        original_append(log, batch_id, **tables)

    monkeypatch.setattr(BatchLog, "append", explain_and_append)
    JOBS["stream_change_plan"](spark, small_catalog)

    plan_pattern = r"(?s)InMemoryTableScan.*hashpartitioning\(guid.*BroadcastHashJoin.*entity_dumps"
    assert plans and all(re.search(plan_pattern, plan) for plan in plans)


def test_schema_drift_filters_both_sides_before_full_outer_join(
    spark, small_catalog, plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(JOBS["column_schema_drift"](spark, small_catalog))

    assert "entity_dumps" not in plan
    assert (
        plan.index("FullOuter")
        < plan.index("BroadcastHashJoin")
        < plan.index("target_objects")
    )


def test_rankings_apply_window_group_limit_before_shuffle(
    spark, small_catalog, plan_of
):
    plan = plan_of(JOBS["top_classified_tables"](spark, small_catalog))
    assert re.findall(r"WindowGroupLimit \[(\w+)#.*Partial", plan) == [
        "catalog_name",
        "guid",
    ]


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("table_statements", ["referredEntities", "columns"]),
        (
            "approx_frequent_labels",
            ["referredEntities", "userDescription", "classifications"],
        ),
        ("map_column_types", ["userDescription", "labels", "classifications"]),
        ("column_comment_statements", ["labels", "classifications", "data_type"]),
    ],
)
def test_unused_fields_are_pruned_from_read_schema(
    spark, small_catalog, plan_of, name, unread
):
    scan = find_table_scan("entity_dumps", plan_of(JOBS[name](spark, small_catalog)))
    assert [field for field in unread if field in scan.partition("ReadSchema")[2]] == []
