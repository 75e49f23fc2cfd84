"""Shared helpers for reading text corpus tables and identifying their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def row_key() -> Column:
    """Build a key from `doc_id` and a text hash to distinguish rows with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))
