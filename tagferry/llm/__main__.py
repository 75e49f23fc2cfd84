"""Command-line interface with one subcommand per corpus report."""

import argparse
import inspect
from collections.abc import Sequence

from tagferry.llm import queries
from tagferry.runtime.session import create_session
from tagferry.sources.outputs import publish

REPORTS = (
    queries.url_verdicts,
    queries.archived_pages,
    queries.page_texts,
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.text_loops,
    queries.license_labels,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.personal_data,
    queries.formatted_conversations,
    queries.conversation_digests,
    queries.packed_sequences,
    queries.compressed_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report and publish it as the `result` table in a new output directory version."""
    parser = argparse.ArgumentParser(
        "tagferry.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="REPORT", required=True)
    for report in REPORTS:
        description = inspect.getdoc(report)
        subparser = subparsers.add_parser(
            report.__name__, help=description.split("\n")[0]
        )
        subparser.description = description
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--input", required=True, metavar="DIR", help="the corpus folder"
        )
        subparser.add_argument(
            "--output", required=True, metavar="DIR", help="the result folder"
        )
    arguments = parser.parse_args(argv)

    spark = create_session()
    with publish(spark, arguments.output) as results:
        writes_archives = arguments.report is queries.archived_pages
        options = {"archive_dir": results.path("archives")} if writes_archives else {}
        results.write_table(
            "result", arguments.report(spark, arguments.input, **options)
        )
    print(results.folder)


if __name__ == "__main__":
    main()
