"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tagferry import JOBS, Inputs
from tagferry.operators.grouping import latest_per_key
from tagferry.runtime import files
from tagferry.streaming import streams
from tagferry.streaming.tables import BatchLog, NoCommittedBatchError, UpsertTable
from tests import builders as b
from tests.comparing import assert_matches_spec, collect_sorted_rows

STREAMED_TABLES = {
    "stream_change_plan": ["search_hits"],
    "stream_apply_changes": ["search_hits"],
    "stream_current_entities": ["entity_dumps"],
    "stream_crawl_progress": ["entity_dumps"],
    "stream_hit_fetch_match": ["search_hits", "entity_dumps"],
}


class TwoBatchSource:
    """Simulates late data: delivers each table's second half, then its first in a backdated file."""

    def __init__(self, catalog: str, tables: list[str], base_dir: Path):
        self.whole = Inputs(catalog)
        self.inputs = Inputs(
            catalog, paths={table: str(base_dir / table) for table in tables}
        )
        for path in self.inputs.paths.values():
            Path(path).mkdir()

    def deliver(self, batch_index: int) -> None:
        for table, table_dir in self.inputs.paths.items():
            rows = pq.read_table(self.whole.path(table))
            batches = rows[len(rows) // 2 :], rows[: len(rows) // 2]
            pq.write_table(batches[batch_index], f"{table_dir}/{batch_index}.parquet")
            if batch_index > 0:
                os.utime(f"{table_dir}/{batch_index}.parquet", (0, 0))


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_handles_late_files_and_batch_replay(
    spark, dirty_catalog, tmp_path, output_dir, name
):
    source = TwoBatchSource(dirty_catalog, STREAMED_TABLES[name], tmp_path)
    source.deliver(0)
    JOBS[name](spark, source.inputs, output_dir)
    # Simulate a crash after the first batch is written but before its checkpoint commit.
    shutil.rmtree(Path(output_dir, "checkpoint", "commits"))
    source.deliver(1)

    assert_matches_spec(
        JOBS[name](spark, source.inputs, output_dir), name, dirty_catalog
    )


def test_partially_written_batch_is_reprocessed(
    spark, dirty_catalog, tmp_path, output_dir, monkeypatch
):
    source = TwoBatchSource(dirty_catalog, ["search_hits"], tmp_path)
    job = JOBS["stream_change_plan"]
    log = BatchLog(spark, f"{output_dir}/tables")
    source.deliver(0)
    n_writes = job(spark, source.inputs, output_dir).count()
    source.deliver(1)

    def raise_storage_error(*_):
        raise OSError("the storage is gone")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        patch.setattr(files, "touch", raise_storage_error)
        job(spark, source.inputs, output_dir)
    assert log.read("plan").count() == n_writes

    assert_matches_spec(
        job(spark, source.inputs, output_dir), "change_plan", dirty_catalog
    )
    assert_matches_spec(log.read("rejects"), "input_rejects", dirty_catalog)


def test_single_file_is_processed_exactly_once_across_batches(
    spark, dirty_catalog, output_dir
):
    for _ in range(2):
        JOBS["stream_current_entities"](spark, dirty_catalog, output_dir)

    dumps_df = Inputs(dirty_catalog).read(spark, "entity_dumps")
    missing_guid_df = dumps_df.filter("get(entities, 0).guid IS NULL")
    quarantine_df = BatchLog(spark, f"{output_dir}/tables").read("quarantine")
    assert collect_sorted_rows(quarantine_df, "dump_seq") == collect_sorted_rows(
        missing_guid_df, "dump_seq"
    )
    assert len(list(Path(output_dir, "tables").iterdir())) > 1
    assert all(spark.conf.get(key, None) is None for key in streams.STATE_SETTINGS)


def test_crawl_progress_deduplicates_dumps(spark, tmp_path):
    dumps = [b.make_table_dump(seq, f"t{seq}", [b.column("c")]) for seq in range(3)]
    source = b.write_tables(tmp_path, entity_dumps=dumps + dumps[:1] * 1000)
    progress_df = JOBS["stream_crawl_progress"](spark, source)

    assert collect_sorted_rows(progress_df, "n_dumps", "n_references") == [(3, 3)]


def test_empty_source_directory_raises(spark, dirty_catalog, tmp_path):
    with pytest.raises(NoCommittedBatchError):
        JOBS["stream_change_plan"](
            spark, TwoBatchSource(dirty_catalog, ["search_hits"], tmp_path).inputs
        )


def test_upsert_table_skips_batches_before_latest_snapshot(spark, output_dir):
    log = BatchLog(spark, output_dir)
    table = UpsertTable(
        log, lambda df: latest_per_key(df, ["key"], ["n"]), snapshot_every=2
    )
    for batch_id, n in enumerate([5, 9, 1, 7, 3, 2]):
        batch_df = spark.sql(
            f"VALUES ('shared', {n}), ('own {batch_id}', 0) AS rows(key, n)"
        )
        table.upsert(batch_id, batch_df)

    assert dict(collect_sorted_rows(table.read())) == {
        "shared": 9,
        **{f"own {n}": 0 for n in range(6)},
    }
    assert {Path(file).parts[-3][:6] for file in table.read().inputFiles()} == {
        "000004",
        "000005",
    }
