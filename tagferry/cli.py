"""Command-line interface with a `migrate` subcommand and one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from tagferry.functions.ddl import SAFE, STYLES
from tagferry.jobs import JOBS
from tagferry.model import EXECUTE_MODE, SourceTypes
from tagferry.plans.migration import DRY_RUN, Migration, RejectedInput, migrate
from tagferry.registry import Job
from tagferry.runtime.session import create_session
from tagferry.sources.inputs import Inputs
from tagferry.sources.outputs import latest_version, publish
from tagferry.sources.schemas import TABLE_SCHEMAS
from tagferry.streaming.tables import NoCommittedBatchError

# Exit code returned when a strict migration rejects invalid input.
EXIT_REJECTED = 3

# Job options other than inputs and outputs. Defaults come from each job's signature.
JOB_OPTIONS = {
    "root": {"help": "the source path to migrate"},
    "allowed_types": {
        "nargs": "+",
        "metavar": "TYPE",
        "help": "the hit types to accept",
    },
    "connect": {
        "type": resolve_name,
        "metavar": "MODULE:FUNCTION",
        "help": "a function that opens a DB-API connection to the target",
    },
    "open_source": {
        "type": resolve_name,
        "metavar": "MODULE:FUNCTION",
        "help": "a function that signs in to the source and returns one that fetches",
    },
    "lanes": {"type": int, "help": "the number of sessions that run side by side"},
    "connections": {"type": int, "help": "how many connections to use at once"},
    "per_catalog": {"type": int, "help": "how many tables to list for each catalog"},
    "min_share": {
        "type": float,
        "help": "the share of all uses that makes a label frequent",
    },
    "n_subjects": {"type": int, "help": "how many subject areas to form"},
    "max_passes": {
        "type": int,
        "help": "how often to refine the subject areas at most",
    },
    "stretch_size": {
        "type": int,
        "help": "how many statements may be under way together",
    },
    "max_tags": {"type": int, "help": "how many tags the target allows on one object"},
    "max_key_length": {
        "type": int,
        "help": "the longest tag key that the target allows",
    },
    "max_value_length": {
        "type": int,
        "help": "the longest tag value that the target allows",
    },
    "forbidden_characters": {
        "help": "the characters that the target refuses in a tag key"
    },
}

logger = logging.getLogger("tagferry")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = create_session(dict(arguments.conf))
    try:
        arguments.run(spark, _load_inputs(spark, arguments), arguments)
    except RejectedInput as exc:
        logger.error("%s", exc)
        return EXIT_REJECTED
    except NoCommittedBatchError:
        logger.info("No input has arrived yet.")
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        "tagferry",
        description="Carry the tags and comments of a data catalog into another.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_shared_options(subparser)
        return subparser

    _add_migrate_options(
        add_command("migrate", "Migrate one root, as a dry run or for real.")
    )
    for name, job in JOBS.items():
        _add_job_options(add_command(name, inspect.getdoc(job)), job)
    return parser


def _add_shared_options(parser: argparse.ArgumentParser) -> None:
    def add_key_value_option(
        flag: str, metavar: str, help_text: str, allowed_keys: Sequence[str] = ()
    ) -> None:
        def parse_key_value(text: str) -> tuple[str, str]:
            key, separator, value = text.partition("=")
            if not separator:
                raise argparse.ArgumentTypeError(f"expected {metavar}")
            if allowed_keys and key not in allowed_keys:
                raise argparse.ArgumentTypeError(
                    f"{key!r} is none of {', '.join(allowed_keys)}"
                )
            return key, value

        parser.add_argument(
            flag,
            type=parse_key_value,
            action="append",
            default=[],
            metavar=metavar,
            help=help_text,
        )

    parser.add_argument(
        "--input", required=True, metavar="DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="DIR", help="the folder for results"
    )
    parser.add_argument(
        "--format", default="parquet", help="the format of the input tables"
    )
    parser.add_argument(
        "--after",
        action="append",
        default=[],
        metavar="DIR",
        help="read the newest version of each input table that runs wrote to this output folder",
    )
    add_key_value_option(
        "--table",
        "NAME=PATH",
        "an input table that lies elsewhere",
        list(TABLE_SCHEMAS),
    )
    kinds = [field.name for field in fields(SourceTypes)]
    add_key_value_option(
        "--source-type", "KIND=NAME", "a type name of the source catalog", kinds
    )
    add_key_value_option("--conf", "KEY=VALUE", "a Spark setting")


def _add_migrate_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_migration)
    parser.add_argument(
        "--root", help="the source path to migrate; by default the whole export"
    )
    _add_option(parser, "allowed_types")
    parser.add_argument(
        "--mode",
        default=DRY_RUN,
        help=f"only '{EXECUTE_MODE}' writes the target's new state",
    )
    parser.add_argument(
        "--style", choices=STYLES, default=SAFE, help="how statements are spelt"
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop if any input is faulty"
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(run=_run_job)
    parser.add_argument(
        "--show", type=int, metavar="N", help="print N rows of the result"
    )
    for name, default in _get_job_options(job).items():
        _add_option(parser, name, default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, default: object = None
) -> None:
    option = JOB_OPTIONS[name] | {"default": default}
    if default is inspect.Parameter.empty:
        option["required"] = True
    elif default is not None:
        option["help"] += " (default: %(default)s)"
    parser.add_argument(f"--{name.replace('_', '-')}", **option)
    if name == "allowed_types":
        help_text = "instead accept every hit type that is part of this text"
        parser.add_argument("--allowed-text", dest=name, metavar="TEXT", help=help_text)


def _get_job_options(job: Job) -> dict[str, object]:
    _spark, _source, *params = inspect.signature(job).parameters.values()
    return {param.name: param.default for param in params if param.name != "output_dir"}


def _load_inputs(spark: SparkSession, arguments: argparse.Namespace) -> Inputs:
    source_types = replace(SourceTypes(), **dict(arguments.source_type))
    inputs = Inputs(
        arguments.input, arguments.format, dict(arguments.table), types=source_types
    )
    for upstream_dir in arguments.after:
        # A job that reads its own previous output has none on its first run.
        if (
            upstream_dir != arguments.output
            and latest_version(spark, upstream_dir) is None
        ):
            raise SystemExit(f"No run has finished in {upstream_dir}.")
        inputs = inputs.after(spark, upstream_dir)
    return inputs


def _run_migration(
    spark: SparkSession, inputs: Inputs, arguments: argparse.Namespace
) -> None:
    settings = {
        field.name: getattr(arguments, field.name) for field in fields(Migration)
    }
    results = migrate(spark, inputs, Migration(**settings), arguments.output)
    for name in results.names():
        if name != "script":
            logger.info("%s: %d rows", name, results.read(name).count())
    print(results.folder)


def _run_job(
    spark: SparkSession, inputs: Inputs, arguments: argparse.Namespace
) -> None:
    """Run the selected job. If it takes no `output_dir`, write its output to the `result` table."""
    job = JOBS[arguments.command]
    options = {name: getattr(arguments, name) for name in _get_job_options(job)}
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, inputs, output_dir=arguments.output, **options)
    else:
        with publish(spark, arguments.output) as results:
            result_df = results.write_table("result", job(spark, inputs, **options))
    if arguments.show:
        result_df.show(arguments.show, truncate=80)
