"""Incrementally ingest raw crawl files into numbered `export_lines`, loading each file only once.

Line order determines which hit and dump take precedence, so it must not depend on how Spark splits
the files. Only per-split line counts are shuffled. Their running total gives the first id of each
split, and lines within the split are numbered sequentially from there.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tagferry.operators.joins import lookup_join
from tagferry.operators.windows import prepare_ordered_groups
from tagferry.runtime.scratch import materialize
from tagferry.sources.export_files import FILE_KEY, list_files, read_lines

_SPLIT_KEY = (*FILE_KEY, "offset")
_WRITTEN_AT = "timestampadd(MICROSECOND, modified_micros, TIMESTAMP_NTZ '1970-01-01') AS written_at"


@dataclass(frozen=True)
class Delivery:
    """The data added to a raw file directory since the last ingestion.

    Attributes:
        lines: the new `export_lines` rows, each with its source `file` and 1-based `line_no`.
        ledger: the `FILE_KEY`, `first_line_id` and `n_lines` of every non-empty file ingested so far.
    """

    lines: DataFrame
    ledger: DataFrame

    @classmethod
    def collect(
        cls, spark: SparkSession, input_dir: str, ledger: DataFrame | None
    ) -> "Delivery":
        """Assign ids, in path order, to the lines of files not yet recorded in `ledger`.

        Files older than the oldest new file are not opened.
        """
        files = list_files(spark, input_dir).select(*FILE_KEY)
        if ledger is None:
            ledger = files.filter("false").selectExpr(
                "*", "0L AS first_line_id", "0L AS n_lines"
            )
        (next_id,) = ledger.selectExpr(
            "coalesce(max(first_line_id + n_lines), 0)"
        ).first()
        (min_mtime,) = (
            files.join(ledger, list(FILE_KEY), "anti")
            .agg(F.min("modified_micros"))
            .first()
        )

        raw_lines = materialize(read_lines(spark, input_dir, min_mtime), "raw-lines")
        splits = materialize(_assign_split_ids(raw_lines, ledger, next_id), "stretches")
        line_id_expr = "first_id + place - first_place"
        lines = lookup_join(raw_lines, splits, _SPLIT_KEY, "inner").selectExpr(
            f"{line_id_expr} AS line_id",
            _WRITTEN_AT,
            "kind",
            "body",
            "file",
            f"{line_id_expr} - first_line_id + 1 AS line_no",
        )
        new_entries = splits.groupBy(*FILE_KEY, "first_line_id").agg(
            F.sum("n_lines").alias("n_lines")
        )
        return cls(lines, ledger.unionByName(new_entries))


def _assign_split_ids(
    raw_lines: DataFrame, ledger: DataFrame, next_id: int
) -> DataFrame:
    """Return each split of the new files with its `first_id` and its file's `first_line_id`."""
    split_counts = raw_lines.groupBy(*_SPLIT_KEY).agg(
        F.min("place").alias("first_place"), count("*").alias("n_lines")
    )
    new_splits = split_counts.join(ledger, list(FILE_KEY), "anti").withColumn(
        "all", lit(0)
    )
    new_splits, ordered_groups = prepare_ordered_groups(
        new_splits, ["all"], ["file", "offset"]
    )
    running_totals = ordered_groups.with_running_total(
        new_splits, "n_lines", "n_so_far"
    )
    numbered = running_totals.selectExpr(
        *_SPLIT_KEY,
        "first_place",
        "n_lines",
        f"{next_id} + n_so_far - n_lines AS first_id",
    )
    return numbered.withColumn(
        "first_line_id", F.min("first_id").over(Window.partitionBy("file"))
    )
