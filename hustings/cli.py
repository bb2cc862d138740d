"""CLI to list, describe and run jobs, or build a data directory from CSV files."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from hustings import catalog
from hustings.publishing import importing
from hustings.publishing.versioned import VersionedTable
from hustings.session import build_session
from hustings.sources.tables import read_table, write_table


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hustings", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    describe_parser = subparsers.add_parser(
        "describe", help="show a job's purpose, options and SQL"
    )
    describe_parser.add_argument("job", choices=catalog.get_jobs(), metavar="JOB")
    describe_parser.set_defaults(command=_describe_job)

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=catalog.get_jobs(), metavar="JOB")
    run_parser.add_argument("--input", required=True, help="the data folder")
    run_parser.add_argument(
        "--output", help="where to write; without it the first rows are printed"
    )
    run_parser.add_argument(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    run_parser.set_defaults(command=_run_job)

    import_parser = subparsers.add_parser(
        "import-csv", help="add a CSV file to a data folder"
    )
    import_parser.add_argument(
        "table", choices=[*importing.CONTEST_TABLES, "entity_aliases"]
    )
    import_parser.add_argument("path", help="a CSV file, or a folder of them")
    import_parser.add_argument("--output", required=True, help="the data folder")
    import_parser.add_argument(
        "--contest", type=int, default=1, help="the contest that the file is about"
    )
    import_parser.set_defaults(command=_import_table)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list a keyed table's replaced bucket folders"
    )
    superseded_parser.add_argument("path", help="the table's folder")
    superseded_parser.set_defaults(command=_superseded)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in catalog.get_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _describe_job(args: argparse.Namespace) -> None:
    job = catalog.get_jobs()[args.job]
    print(inspect.getdoc(job), end="\n\n")
    for name, default in catalog.get_job_options(job).items():
        print(f"--option {name}={json.dumps(default, ensure_ascii=False)}")
    if sql := catalog.read_job_sql(job):
        print(f"\n{sql}")


def _run_job(args: argparse.Namespace) -> None:
    job = catalog.get_jobs()[args.job]
    options = dict(args.option)
    valid_options = list(catalog.get_job_options(job))
    if unknown := sorted(set(options) - set(valid_options)):
        raise SystemExit(
            f"{args.job} has no option {unknown[0]}; it takes {valid_options or 'none'}"
        )
    if "output_dir" in valid_options:
        options.setdefault("output_dir", args.output)
    result = job(build_session(args.master), args.input, **options)
    if args.output and "output_dir" not in valid_options:
        result = write_table(result, args.output, args.job)
    result.show()


def _import_table(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    if args.table == "entity_aliases":
        importing.import_aliases(spark, args.path, args.output)
    else:
        importing.import_contest(
            spark, args.path, args.output, args.table, args.contest
        )
    print(
        f"{args.table} now holds {read_table(spark, args.output, args.table).count()} rows"
    )


def _superseded(args: argparse.Namespace) -> None:
    for bucket_dir in VersionedTable(
        build_session(args.master), args.path, key=()
    ).superseded():
        print(bucket_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hustings").setLevel(logging.INFO)
    try:
        args.command(args)
    except AnalysisException as error:
        raise SystemExit(str(error)) from None
