"""Tests that shuffle size per catalog column is bounded and that optimizations preserve results."""

import random
from collections.abc import Callable
from pathlib import Path
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tagferry import JOBS
from tagferry.operators import grouping, joins, suggestions
from tests import builders as b
from tests.comparing import collect_sorted_rows

N_TABLES, WIDTH, N_CLASSES = 150, 40, 50


@pytest.fixture(scope="module")
def wide_catalog(tmp_path_factory) -> str:
    """Synthetic tables with random names. In the target, each lacks one column and has one tag."""
    rng = random.Random(0)

    def random_string(length: int) -> str:
        return "".join(rng.choices(ascii_lowercase, k=length))

    words = [random_string(8) for _ in range(60)]
    classes = [random_string(24) for _ in range(N_CLASSES)]
    dumps = []
    hits = []
    objects = [b.make_address("db"), b.make_address("db", "s")]
    tags = []
    for seq in range(N_TABLES):
        table, column_names = f"t{random_string(40)}", rng.sample(words, WIDTH)
        columns = [
            b.make_entity(
                random_string(36),
                b.COLUMN,
                name,
                data_type="int",
                description=" ".join(rng.sample(words, 3)),
                classes=[b.classified(rng.choice(classes))],
            )
            for name in column_names
        ]
        dumps.append(b.make_table_dump(seq, table, columns))
        hits.append(b.make_hit(seq, table))
        objects.append(b.make_address("db", "s", table))
        objects += [
            b.make_address("db", "s", table, name, data_type="int")
            for name in column_names[1:]
        ]
        tags.append(b.make_address("db", "s", table, column_names[1], tag_key="old"))
    audit_fields = {"set_at": b.START, "set_by": "migration"}
    return b.write_tables(
        tmp_path_factory.mktemp("wide"),
        type_definitions=[
            b.make_type_export(*(b.make_definition(name, name[:6]) for name in classes))
        ],
        entity_dumps=dumps,
        search_hits=hits,
        target_objects=objects,
        target_tags=tags,
        target_tag_log=[
            {**tag, **audit_fields, "write_id": i} for i, tag in enumerate(tags)
        ],
    )


@pytest.fixture
def run_measured(spark, configure, wide_catalog) -> Callable[[str], tuple[int, float]]:
    """Job runner that returns row count and shuffle bytes per column, with auto-broadcast off."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def get_file_size(path: Path) -> int:
        try:
            return path.stat().st_size
        except FileNotFoundError:
            return 0

    def run_job(name: str) -> tuple[int, float]:
        existing_files = list_shuffle_files()
        result_df = JOBS[name](spark, wide_catalog)
        n_rows = len(result_df.collect())
        return n_rows, sum(
            map(get_file_size, list_shuffle_files() - existing_files)
        ) / (N_TABLES * WIDTH)

    return run_job


@pytest.mark.parametrize("max_task_rows", [1, grouping.MAX_TASK_ROWS])
def test_presence_flag_handles_null_and_duplicate_keys(
    spark, monkeypatch, max_task_rows
):
    monkeypatch.setattr(grouping, "MAX_TASK_ROWS", max_task_rows)
    df = spark.sql(
        "VALUES ('a', NULL, 1), ('a', NULL, 1), (NULL, 'a', 2), ('a', '', 3)"
    )
    lookup_df = spark.sql("VALUES ('a', NULL), ('a', NULL), ('b', 'c') AS names(x, y)")
    flagged_df = joins.with_presence_flag(
        df.toDF("x", "y", "n"), lookup_df, ["x", "y"], ["x"]
    )

    assert collect_sorted_rows(flagged_df, "n", "is_present") == [
        (1, True),
        (1, True),
        (2, False),
        (3, False),
    ]


def test_hot_key_is_not_shuffled_to_single_partition(spark, monkeypatch):
    monkeypatch.setattr(grouping, "MAX_TASK_ROWS", 100)

    def get_max_partitions_per_key(key_expr: str) -> int:
        df = grouping.repartition_by_keys(
            spark.range(0, 800, 1, 4).selectExpr(f"{key_expr} AS key"), ["key"]
        )
        key_partitions_df = df.select("key", spark_partition_id()).distinct()
        return key_partitions_df.groupBy("key").count().agg(F.max("count")).first()[0]

    assert (
        get_max_partitions_per_key("id % 40"),
        get_max_partitions_per_key("id % 2"),
    ) == (1, 4)


def test_suggestions_do_not_shuffle_class_counts_per_column(run_measured):
    n_rows, shuffle_bytes_per_column = run_measured("suggest_column_classifications")
    assert n_rows == N_TABLES * WIDTH
    assert shuffle_bytes_per_column < 650


def test_predictions_are_independent_of_broadcast_limit(
    spark, monkeypatch, wide_catalog
):
    job = JOBS["suggest_column_classifications"]
    expected = collect_sorted_rows(job(spark, wide_catalog))
    monkeypatch.setattr(suggestions, "MAX_BROADCAST_COUNTS", 30 * N_CLASSES)
    assert collect_sorted_rows(job(spark, wide_catalog)) == expected


def test_add_missing_columns_colocates_columns_by_table(run_measured):
    n_rows, shuffle_bytes_per_column = run_measured("add_missing_columns")
    assert n_rows == N_TABLES
    assert shuffle_bytes_per_column < 140
