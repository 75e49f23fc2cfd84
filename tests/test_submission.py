"""Tests for submitting statements through DB-API connections."""

import uuid
from pathlib import Path

import pytest

from tagferry import latest_version
from tagferry.model import PLAN_ORDER
from tagferry.operators.submission import submit_live
from tagferry.plans.migration import submit_statements_to_catalog
from tests import builders as b
from tests.comparing import collect_sorted_rows

N_TABLES = 40


def make_recording_connector(log_dir: Path, refused: str = "nothing"):
    """Return a factory for fake connections that each log their statements to a separate file."""
    log_dir.mkdir()

    class RecordingConnection:
        def __init__(self):
            self.log = log_dir.joinpath(uuid.uuid4().hex).open("w")

        def cursor(self):
            return self

        def execute(self, statement: str) -> None:
            if refused in statement:
                raise PermissionError("not the owner")
            print(statement, file=self.log)

        def close(self) -> None:
            self.log.close()

    return RecordingConnection


def read_recorded_statements(log_dir: Path) -> list[list[str]]:
    return [log_file.read_text().splitlines() for log_file in log_dir.iterdir()]


def entries(journal_df) -> list:
    return journal_df.orderBy(*PLAN_ORDER).collect()


@pytest.fixture
def source(tmp_path) -> str:
    """Source catalog whose tables generate two statements each."""
    return b.write_tables(
        tmp_path,
        search_hits=[b.make_hit(i, f"t{i}") for i in range(N_TABLES)],
        entity_dumps=[b.make_table_dump(i, f"t{i}") for i in range(N_TABLES)],
    )


def test_statements_are_submitted_once_and_in_order(spark, source, tmp_path):
    connect = make_recording_connector(tmp_path / "target")
    journal = entries(
        submit_statements_to_catalog(spark, source, connect=connect, connections=3)
    )

    script = [entry.statement for entry in journal]
    connection_logs = read_recorded_statements(tmp_path / "target")
    assert [entry.status for entry in journal] == ["applied"] * 2 * N_TABLES
    assert sorted(statement for log in connection_logs for statement in log) == sorted(
        script
    )
    assert all(log == sorted(log, key=script.index) for log in connection_logs)


def test_single_connection_stops_at_first_failure(spark, source, tmp_path):
    connect = make_recording_connector(tmp_path / "target", refused="`t5`")
    journal = entries(
        submit_statements_to_catalog(spark, source, connect=connect, connections=1)
    )

    statuses = [entry.status for entry in journal]
    assert statuses == ["applied"] * 10 + ["failed"] + ["not_submitted"] * (
        2 * N_TABLES - 11
    )
    assert journal[10].error == "PermissionError: not the owner"
    assert sum(map(len, read_recorded_statements(tmp_path / "target"))) == 10


def test_multiple_connections_stop_at_end_of_failed_batch(spark, source, tmp_path):
    connect = make_recording_connector(tmp_path / "target", refused="`t5`")
    journal = entries(
        submit_statements_to_catalog(spark, source, connect=connect, connections=3)
    )

    assert [entry.status for entry in journal if entry.hit_seq == 5] == [
        "failed",
        "not_submitted",
    ]
    assert {entry.status for entry in journal if entry.hit_seq >= 8} == {
        "not_submitted"
    }
    applied = [entry.statement for entry in journal if entry.status == "applied"]
    assert sorted(sum(read_recorded_statements(tmp_path / "target"), [])) == sorted(
        applied
    )


@pytest.mark.parametrize("n_statements", [500, 50_000])
def test_statements_applied_after_failure_are_bounded_by_batch_size(
    spark, tmp_path, n_statements
):
    script_df = spark.range(n_statements).selectExpr(
        *(f"{'id' if name == 'hit_seq' else 1} AS {name}" for name in PLAN_ORDER),
        *("'c' AS catalog_name", "'s' AS schema_name", "string(id) AS table_name"),
        "'<' || id || '>' AS statement",
    )
    connect = make_recording_connector(tmp_path / "target", refused="<33>")
    journal_df = submit_live(script_df, connect, connections=8, stretch_size=20)

    assert journal_df.count() == n_statements
    assert journal_df.filter("status = 'applied' AND hit_seq < 33").count() == 33
    assert 0 < journal_df.filter("status = 'applied' AND hit_seq > 33").count() < 20


def test_connection_error_is_recorded_in_journal(spark, source, tmp_path, output_dir):
    log_dir = tmp_path / "target"
    open_connection = make_recording_connector(log_dir)

    def connect():
        if len(list(log_dir.iterdir())) == 3:
            raise ConnectionError("no route")
        return open_connection()

    submit_statements_to_catalog(spark, source, connect, output_dir, connections=1)
    journal = entries(latest_version(spark, output_dir).read("journal"))

    statuses = [entry.status for entry in journal]
    assert statuses == ["applied"] * 4 + ["failed"] + ["not_submitted"] * (
        2 * N_TABLES - 5
    )
    assert journal[4].error == "ConnectionError: no route"


def test_rejects_and_unsupported_hits_are_written(spark, tmp_path, output_dir):
    hits = [
        b.make_hit(0, "absent"),
        b.make_hit(1, "v", "file"),
        b.make_hit(2, "d", b.DATABASE),
    ]
    source = b.write_tables(tmp_path, search_hits=hits)
    connect = make_recording_connector(tmp_path / "to")
    allowed_types = [b.TABLE, "file"]
    journal_df = submit_statements_to_catalog(
        spark, source, connect, output_dir, allowed_types=allowed_types
    )
    results = latest_version(spark, output_dir)

    assert journal_df.isEmpty()
    assert collect_sorted_rows(results.read("rejects"), "hit_seq", "reason") == [
        (0, "missing_entity")
    ]
    assert collect_sorted_rows(results.read("unsupported"), "hit_seq") == [(1,)]
