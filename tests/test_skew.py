"""Tests that joins, windows and graph jobs stay correct and balanced across tasks under key skew."""

import random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lag,
    lead,
    sort_array,
    spark_partition_id,
)

from tagferry.operators import membership, windows
from tagferry.operators.crawls import compute_fetch_lags
from tagferry.operators.graphs import connected_components, shortest_distances
from tagferry.operators.joins import lookup_join, salted_join
from tagferry.plans.exports import Exports
from tests import builders as b
from tests.comparing import collect_sorted_rows


def create_skewed_df(spark, n_rows: int, id_col: str) -> DataFrame:
    """Create sequentially numbered rows where a third have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id DIV 4 END AS key"
    return spark.range(n_rows).selectExpr(key_expr, f"id AS {id_col}")


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salted_join_distributes_key_skewed_on_both_sides(spark):
    left_df = create_skewed_df(spark, 600, "l")
    right_df = create_skewed_df(spark, 300, "r")
    joined_df = salted_join(
        left_df, right_df, "key", split_left_by="l", split_right_by="r", piece_rows=100
    )

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert get_max_partition_share(joined_df) < 0.25


def test_salted_left_join_keeps_each_unmatched_row_once(spark):
    left_df = create_skewed_df(spark, 600, "l")
    right_df = create_skewed_df(spark, 300, "r").filter("key > 0")
    joined_df = salted_join(
        left_df, right_df, "key", split_left_by="l", how="left", piece_rows=2
    )

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", "left")
    )
    with pytest.raises(ValueError, match="not split"):
        salted_join(
            left_df, right_df, "key", split_left_by="l", split_right_by="r", how="left"
        )


def test_salted_join_distributes_all_hot_keys(spark):
    left_df = spark.range(1500 * 40).selectExpr("id % 1500 AS key", "id AS l")
    right_df = spark.range(1500).toDF("key")
    joined_df = salted_join(left_df, right_df, "key", split_left_by="l", piece_rows=5)
    partition_counts_df = joined_df.groupBy("key", spark_partition_id()).count()
    key_stats_df = partition_counts_df.groupBy("key").agg(
        count("*") > 1, F.sum("count")
    )

    assert sorted(map(tuple, key_stats_df.collect())) == [
        (key, True, 40) for key in range(1500)
    ]


def test_fetch_lags_distribute_hot_id_within_one_hour(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    noon = "TIMESTAMP_NTZ '2024-03-30 12:00:00'"
    hits_df = spark.range(200).selectExpr(
        "id AS hit_seq", "'hot' AS id", f"{noon} AS found_at"
    )
    pairs_df = compute_fetch_lags(
        hits_df, hits_df.toDF("dump_seq", "guid", "fetched_at")
    )

    assert collect_sorted_rows(pairs_df, "hit_seq", "dump_seq") == [
        (h, d) for h in range(200) for d in range(200)
    ]
    assert get_max_partition_share(pairs_df) < 0.6


@pytest.mark.parametrize(
    ("n_rows", "width"), [(1, 1), (1, 5), (membership.FILTER_ROWS, 1)]
)
def test_bloom_joins_are_exact_even_with_saturated_filter(
    spark, monkeypatch, n_rows, width
):
    monkeypatch.setattr(membership, "FILTER_ROWS", n_rows)
    monkeypatch.setattr(membership, "MAX_WIDTH", width)
    df = create_skewed_df(spark, 3000, "_words")
    key = col("key")
    keys_df = spark.range(0, 600, 7).selectExpr("nullif(int(id), 0) AS key")
    is_member = expr("key IS NULL OR (key % 7 = 0 AND key BETWEEN 1 AND 599)")

    assert collect_sorted_rows(
        membership.bloom_semi_join(df, key, keys_df)
    ) == collect_sorted_rows(df.filter(is_member))
    assert collect_sorted_rows(
        membership.bloom_anti_join(df, key, keys_df)
    ) == collect_sorted_rows(df.filter(~is_member))
    false_positives_df = membership.bloom_prefilter(df, key, keys_df).filter(~is_member)
    assert false_positives_df.isEmpty() == (n_rows > 1)


@pytest.mark.parametrize("n_keys", [5_000, 40_000, 170_000])
def test_bloom_filter_scales_with_distinct_keys_and_stays_selective(
    spark, monkeypatch, n_keys
):
    monkeypatch.setattr(membership, "FILTER_ROWS", 1024)
    bloom_df = membership.build_bloom_filter(
        spark.range(3 * n_keys).selectExpr(f"id % {n_keys}")
    )
    candidates_df, rejected_df = membership.split_by_bloom_filter(
        spark.range(n_keys + 100_000), col("id"), bloom_df
    )

    assert rejected_df.filter(f"id < {n_keys}").isEmpty()
    assert candidates_df.count() - n_keys < 2_500
    assert 64 * bloom_df.agg(F.sum(F.size("words"))).first()[0] < 30 * n_keys


def test_bloom_filter_width_is_bounded():
    key_counts = 0, 5 * 10**6, 50 * 10**6, 170 * 10**6, 700 * 10**6, 10**10
    assert [membership.bloom_filter_width(n_keys) for n_keys in key_counts] == [
        1,
        1,
        9,
        31,
        32,
        1,
    ]


def test_lookup_join_is_null_safe_per_key_column(spark):
    df = spark.sql("VALUES ('a', NULL), (NULL, 'a'), (NULL, NULL) AS rows(x, y)")
    lookup_df = spark.sql(
        "VALUES ('a', NULL, 1), (NULL, NULL, 2), ('a', '', 3) AS names(x, y, n)"
    )

    actual = collect_sorted_rows(lookup_join(df, lookup_df, ["x", "y"]))
    assert actual == [(None, None, 2), (None, "a", None), ("a", None, 1)]


def test_planning_distributes_hits_for_single_wide_table(spark, tmp_path):
    columns = [b.column(f"c{i}", description="text") for i in range(70)]
    source = b.write_tables(
        tmp_path,
        search_hits=[b.make_hit(seq, "hot") for seq in range(16_000)],
        entity_dumps=[b.make_table_dump(0, "hot", columns)],
    )
    changes_df = Exports(spark, source).comment_changes()

    assert changes_df.count() == 16_000 * 71
    assert get_max_partition_share(changes_df) < 0.3


@pytest.mark.parametrize("extra", [[], ["dangling"], ["column-c3"], [None]])
def test_wide_table_columns_preserve_reference_order(spark, tmp_path, extra):
    columns = [b.column(f"c{i}") for i in range(300)]
    references = extra + [
        column["guid"] for column in random.Random(0).sample(columns[:200], 200)
    ]
    dump = b.make_table_dump(0, "wide", columns, references=references)
    (table,) = (
        Exports(spark, b.write_tables(tmp_path, entity_dumps=[dump]))
        .entities()
        .collect()
    )

    expected = [
        guid if guid in dump["referredEntities"] else None for guid in references
    ]
    assert [(c.col_pos, c.column_guid) for c in table.columns] == list(
        enumerate(expected)
    )


def test_sliced_groups_match_native_window_functions(spark, monkeypatch):
    monkeypatch.setattr(windows, "MAX_GROUP_ROWS", 100)
    input_df = (
        create_skewed_df(spark, 3000, "n")
        .dropna()
        .selectExpr("*", "nullif(n % 2, 0) * n AS value")
    )
    df, groups = windows.prepare_ordered_groups(input_df, ["key"], ["n"])
    assert df.groupBy(*groups.partition).count().agg(F.max("count")).first()[0] < 600

    df = groups.with_previous(df, "value", "previous")
    df = groups.with_next(df, "value", "next")
    df = groups.with_running_total(df, "n", "total")
    window = Window.partitionBy("key").orderBy("n")
    window_exprs = {
        "previous": lag("value"),
        "next": lead("value"),
        "total": F.sum("n"),
    }
    expected_df = input_df.withColumns(
        {name: window_exprs[name].over(window) for name in window_exprs}
    )
    assert collect_sorted_rows(df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = range(300)
    star = range(1000, 1300)
    cycle = range(2000, 2003)
    edges = [(node, node + 1) for node in chain[:-1]] + [
        (node, star[7]) for node in star
    ]
    edges += [
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (2001, 2000),
        (9, None),
        (5000, 5000),
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )

    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("all")
    )
    assert collect_sorted_rows(components_df, "all") == [
        ([*chain],),
        ([*star],),
        ([*cycle],),
    ]


def test_shortest_distances_match_breadth_first_search(spark):
    edges = [(node, node + 1) for node in range(20)] + [(3, 6), (9, 2), (5, 5), (0, 1)]
    expected = []
    for start in range(21):
        visited, frontier = {start}, {start}
        for distance in range(1, 21):
            frontier = {
                target for source, target in edges if source in frontier
            } - visited
            visited |= frontier
            expected += [(start, target, distance) for target in frontier]

    distances_df = shortest_distances(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert collect_sorted_rows(distances_df) == sorted(expected)
