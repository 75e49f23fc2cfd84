"""Tests for ingesting export files. The malformed lines are synthetic test data."""

import bz2
import gzip
import json
import os
from datetime import UTC
from pathlib import Path

import pytest

from tagferry import JOBS, Inputs, latest_version
from tests import builders as b
from tests.comparing import collect_sorted_rows

LONG_KEY = "k" * 50_001


def deliver(path: Path, content: bytes, minute: float = 0) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    compress = {".gz": gzip.compress, ".bz2": bz2.compress}.get(path.suffix, bytes)
    path.write_bytes(compress(content))
    os.utime(path, (b.timestamp_at(minute).replace(tzinfo=UTC).timestamp(),) * 2)


def to_json_lines(*documents: dict) -> bytes:
    lines = (
        json.dumps(document, default=lambda ts: ts.isoformat())
        for document in documents
    )
    return "".join(f"{line}\n" for line in lines).encode()


@pytest.fixture
def crawl(tmp_path) -> Path:
    return tmp_path / "crawl"


@pytest.mark.parametrize("stretch_bytes", [700, 1 << 26])
def test_line_numbering_is_independent_of_input_split_size(
    spark, request, configure, crawl, stretch_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": stretch_bytes})
    configure(
        {
            "spark.sql.files.openCostInBytes": 1,
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    )
    if stretch_bytes < 1000:
        request.getfixturevalue("everything_is_large")
    names = "entity/a b.jsonl", "entity/day=2/c.gz", "hit/1.jsonl.bz2", "hit/2.jsonl"
    expected = []
    for minute, name in enumerate(names):
        bodies = [f"{name} é{n}" * (n % 4) ** 4 for n in range(40)]
        deliver(crawl / name, "\r\n".join(bodies).encode(), -minute)
        kind = name.partition("/")[0]
        expected += [
            (b.timestamp_at(-minute), kind, body, n) for n, body in enumerate(bodies, 1)
        ]
    deliver(crawl / "hit/_unfinished.jsonl", b"{")
    deliver(crawl / "hit/empty.jsonl", b"")

    lines = JOBS["collect_export_files"](spark, crawl).drop("file")
    assert collect_sorted_rows(lines) == [
        (line_id, *line) for line_id, line in enumerate(expected)
    ]


def test_each_run_ingests_only_new_files_including_late_arrivals(
    spark, crawl, output_dir
):
    def ingest_new_lines() -> list[tuple]:
        return collect_sorted_rows(
            JOBS["collect_export_files"](spark, crawl, output_dir), "line_id", "body"
        )

    deliver(crawl / "hit/b", b"first\nsecond\n")
    assert ingest_new_lines() == [(0, "first"), (1, "second")]
    assert ingest_new_lines() == []
    deliver(crawl / "hit/a", b"late \xff\n", minute=-60)
    assert ingest_new_lines() == [(2, "late \ufffd")]
    deliver(crawl / "hit/b", b"anew\n", minute=1)
    assert ingest_new_lines() == [(3, "anew")]
    ledger = latest_version(spark, output_dir).read("ledger")
    assert collect_sorted_rows(ledger, "first_line_id", "n_lines") == [
        (0, 2),
        (2, 1),
        (3, 1),
    ]


def test_ingested_files_are_not_reopened(spark, crawl, output_dir):
    ingested_file = crawl / "hit/old.gz"
    deliver(ingested_file, b"old\n")
    JOBS["collect_export_files"](spark, crawl, output_dir)
    original_stat = ingested_file.stat()
    ingested_file.write_bytes(b"?" * original_stat.st_size)
    os.utime(ingested_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    deliver(crawl / "hit/new.gz", b"new\n", minute=1)

    assert collect_sorted_rows(
        JOBS["collect_export_files"](spark, crawl, output_dir), "body"
    ) == [("new",)]


def test_migrates_raw_files_and_traces_quarantined_line_to_source(
    spark, crawl, tmp_path, output_dir
):
    deliver(crawl / "hit/0.jsonl", b"\xef\xbb\xbf" + to_json_lines(b.make_hit(0, "t")))
    older, newer = (
        to_json_lines(b.make_table_dump(0, "t", description=text))
        for text in ("old", "new")
    )
    deliver(crawl / "entity/0.jsonl.gz", older + b"<html>502</html>\n" + newer)
    lines = JOBS["collect_export_files"](spark, crawl, output_dir)
    inputs = Inputs(b.write_tables(tmp_path)).after(spark, output_dir)
    statements = JOBS["migrate_json_export"](spark, inputs, f"{output_dir}-script")

    assert ('COMMENT ON TABLE db.s.t IS "new";',) in collect_sorted_rows(
        statements, "statement"
    )
    quarantine = latest_version(spark, f"{output_dir}-script").read("quarantine")
    ((file, line_no),) = collect_sorted_rows(
        lines.join(quarantine, "line_id"), "file", "line_no"
    )
    assert file.endswith("entity/0.jsonl.gz") and line_no == 2


def test_missing_directory_raises_and_empty_directory_returns_no_lines(spark, crawl):
    with pytest.raises(FileNotFoundError):
        JOBS["collect_export_files"](spark, crawl)
    (crawl / "hit").mkdir(parents=True)
    assert JOBS["collect_export_files"](spark, crawl).isEmpty()


def test_json_tables_with_long_keys_match_parquet_in_batch_and_streaming(
    spark, crawl, tmp_path
):
    column = b.make_entity(LONG_KEY, b.COLUMN, "c", description="kept")
    tables = {
        "type_definitions": [b.make_type_export(b.make_definition("name", "Name"))],
        "search_hits": [b.make_hit(0, "long", minute=0.001), b.make_hit(1, "plain")],
        "entity_dumps": [
            b.make_table_dump(0, "long", [column]),
            b.make_table_dump(1, "plain"),
        ],
    }
    parquet_inputs = Inputs(b.write_tables(tmp_path, **tables))
    json_inputs = Inputs(str(crawl), "json")
    for name, (first_row, *other_rows) in tables.items():
        deliver(
            crawl / f"{name}.json/0.json",
            to_json_lines({LONG_KEY: [{}], **first_row}, *other_rows),
        )
        assert (
            json_inputs.read(spark, name).collect()
            == parquet_inputs.read(spark, name).collect()
        )
        assert json_inputs.read(spark, name).count() == 1 + len(other_rows)

    plan = collect_sorted_rows(JOBS["change_plan"](spark, parquet_inputs))
    assert any("kept" in write for write in plan)
    assert collect_sorted_rows(JOBS["change_plan"](spark, json_inputs)) == plan
    assert collect_sorted_rows(JOBS["stream_change_plan"](spark, json_inputs)) == plan


@pytest.mark.parametrize(
    "line", ['{"id": "t"', '{"hit_seq": "x"}', f'{{"{LONG_KEY}": }}'], ids=len
)
def test_malformed_json_row_raises_error_with_file_name(spark, crawl, line):
    deliver(
        crawl / "search_hits.json/bad.json",
        to_json_lines(b.make_hit(0, "t")) + line.encode(),
    )
    with pytest.raises(Exception, match=r"Malformed line in \S+/bad\.json: \{"):
        Inputs(str(crawl), "json").read(spark, "search_hits").collect()
