"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from tagferry import EXECUTE_MODE, JOBS, cli, latest_version
from tests import builders as b
from tests.comparing import collect_sorted_rows
from tests.small_catalog import ROOT


@pytest.fixture
def run(spark, small_catalog):
    def run_command(command: str, output, *options: str) -> int:
        return cli.main(
            [command, "--input", small_catalog, "--output", str(output), *options]
        )

    return run_command


def test_incremental_runs_preserve_state_across_dry_run(spark, run, output_dir):
    for entity_type, mode in (
        (b.DATABASE, EXECUTE_MODE),
        (b.TABLE, "dry run"),
        (b.SCHEMA, EXECUTE_MODE),
    ):
        run(
            "migrate",
            output_dir,
            "--after",
            output_dir,
            "--allowed-types",
            entity_type,
            "--mode",
            mode,
        )

    tags_df = latest_version(spark, output_dir).read("target_tags")
    labels_df = tags_df.filter("tag_key IN ('gold', 'pii', 'core')")
    assert collect_sorted_rows(labels_df, "level", "tag_key") == [
        ("catalog", "gold"),
        ("schema", "core"),
    ]


def test_passes_options_to_job(spark, run, output_dir, capsys):
    run("migrate_root_dry_run", output_dir, "--root", f"{ROOT}/crm", "--show", "20")

    stdout = capsys.readouterr().out
    assert "ALTER SCHEMA" in stdout and "ALTER CATALOG" not in stdout
    assert "script" in latest_version(spark, output_dir).names()


def test_strict_migration_fails_on_invalid_input(run, output_dir):
    assert run("migrate", output_dir, "--strict") == cli.EXIT_REJECTED


@pytest.mark.parametrize(
    "option", ["--table=hits=x", "--conf=key", "--after=nowhere", "--style=x"]
)
def test_invalid_option_exits_without_writing_output(run, output_dir, option):
    with pytest.raises(SystemExit) as exc_info:
        run("migrate", output_dir, option)
    assert exc_info.value.code
    assert not Path(output_dir).exists()


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "Returns:" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = Path(__file__).parent.with_name("README.md").read_text()
    assert sorted(set(JOBS) - set(re.findall(r"`(\w+)`", readme))) == []


def test_allowed_types_accepts_list_or_string():
    base_args = ["migrate", "--input", "in", "--output", "out"]
    parse_args = cli.build_parser().parse_args

    assert parse_args([*base_args, "--allowed-types", "a", "b"]).allowed_types == [
        "a",
        "b",
    ]
    assert parse_args([*base_args, "--allowed-text", "a,b"]).allowed_types == "a,b"
