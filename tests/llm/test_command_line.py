import pytest

from tagferry import latest_version
from tagferry.llm.__main__ import main


@pytest.mark.parametrize(
    ("report", "written", "n_rows"),
    [
        ("archived_pages", ["archives", "result"], 250),
        ("formatted_conversations", ["result"], 100),
    ],
)
def test_cli_publishes_report(
    spark, sample_corpus, output_dir, report, written, n_rows
):
    main([report, "--input", sample_corpus, "--output", output_dir])
    version = latest_version(spark, output_dir)
    assert version.names() == written and version.read("result").count() == n_rows
