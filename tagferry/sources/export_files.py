"""Readers for raw crawler output: JSON Lines files of search hits and fetch responses.

Files are discovered recursively under one directory per kind and may be compressed. Names starting
with `.` or `_` are ignored, so a crawler can write to such a name and rename the file when done.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tagferry.runtime.files import exists

KINDS = ("entity", "hit")

# Columns that uniquely identify a file. A rewritten file is treated as a new one.
FILE_KEY = ("file", "modified_micros", "n_bytes")

_FILE_COLUMNS = (
    "_metadata.file_path AS file",
    "unix_micros(_metadata.file_modification_time) AS modified_micros",
    "_metadata.file_size AS n_bytes",
)


def list_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the `FILE_KEY` columns and `kind` of each non-empty file, without opening it."""
    return _scan_files(spark, export_dir, "binaryFile", "_metadata.file_size > 0")


def read_lines(
    spark: SparkSession, export_dir: str, since_micros: int | None
) -> DataFrame:
    """Read lines from files modified at or after `since_micros`. If it is None, read no files.

    Each row has the line's `body`, its `FILE_KEY` columns and `kind`, the `offset` of its input
    split, and a `place` that increments by one per line within the split. Split boundaries can
    change between reads, so write the lines to storage before comparing `place` values.
    """
    since_expr = "bigint(NULL)" if since_micros is None else since_micros
    return _scan_files(
        spark,
        export_dir,
        "text",
        f"_metadata.file_modification_time >= timestamp_micros({since_expr})",
        "_metadata.file_block_start AS offset",
        "monotonically_increasing_id() AS place",
        "make_valid_utf8(value) AS body",
    )


def _scan_files(
    spark: SparkSession,
    export_dir: str,
    file_format: str,
    condition: str,
    *columns: str,
) -> DataFrame:
    """Scan and union the files of each kind. Spark prunes files on `_metadata` before reading."""
    kinds = [kind for kind in KINDS if exists(spark, f"{export_dir}/{kind}")]
    if not kinds:
        raise FileNotFoundError(
            f"{export_dir} has no folder called {' or '.join(KINDS)}."
        )

    def scan_kind(kind: str) -> DataFrame:
        df = spark.read.load(
            f"{export_dir}/{kind}", file_format, recursiveFileLookup=True
        )
        return df.filter(condition).selectExpr(
            *_FILE_COLUMNS, f"'{kind}' AS kind", *columns
        )

    return reduce(DataFrame.union, map(scan_kind, kinds))
