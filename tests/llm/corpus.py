"""Helpers for building synthetic text and DataFrames and comparing results against DuckDB."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tagferry.specs import build_spec_sql


def generate_random_words(count: int, seed: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices("bcdfgklmnprstvaeiou", k=7)) for _ in range(count)]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame with two partitions."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def create_documents_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, list(enumerate(texts)), "doc_id bigint, text string")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the plan has no Python execution, Cartesian products or nested loop joins."""
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(df)
    )


def assert_matches_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the rows match the named SQL spec, comparing only the columns it returns."""
    with duckdb.connect() as conn:
        for source in ("documents", "pages", "benchmark", "conversations"):
            conn.execute(f"CREATE VIEW {source} AS FROM '{data_dir}/{source}.parquet'")
        expected = pa.table(conn.sql(build_spec_sql(name)))
    actual = df.select(*expected.column_names).toArrow()
    actual_rows, expected_rows = (
        Counter(tuple(row.values()) for row in result.to_pylist())
        for result in (actual, expected)
    )
    assert (
        expected_rows
        and not actual_rows - expected_rows
        and not expected_rows - actual_rows
    )
