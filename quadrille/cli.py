"""Command-line interface: ``quadrille JOB DATA_DIR [options]``. Options map to a job's keyword-only arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from quadrille.jobs import JOB_GROUPS
from quadrille.session import build_session
from quadrille.sources.outputs import OutputTable

JobGroups = Mapping[str, Sequence[Callable]]


def build_parser(subjects: JobGroups = JOB_GROUPS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="quadrille",
        description="Run a Spark job. 'quadrille JOB --help' explains a job and its options.",
        epilog=_format_job_list(subjects),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for jobs in subjects.values():
        for job in jobs:
            subparser = subparsers.add_parser(
                job.__name__,
                description=_get_help_text(job),
                formatter_class=argparse.RawDescriptionHelpFormatter,
            )
            subparser.set_defaults(job=job)
            subparser.add_argument(
                "data_dir",
                help="the folder that holds the input tables as NAME.parquet",
            )
            subparser.add_argument(
                "--result",
                metavar="PATH",
                help="also save the returned rows as a table here",
            )
            subparser.add_argument(
                "--show",
                metavar="N",
                type=int,
                default=20,
                help="rows to print (default: 20)",
            )
            _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, subjects: JobGroups = JOB_GROUPS) -> None:
    """Run the job named on the command line, and print the first rows of its result."""
    options = vars(build_parser(subjects).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    show_limit = options.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("quadrille").setLevel(logging.INFO)
    spark = build_session(f"quadrille {job.__name__}")
    result_df = job(spark, **options)
    if result_path:
        result_df = OutputTable(spark, result_path).replace(result_df)
    if show_limit > 0:
        result_df.show(show_limit, truncate=40)


def _get_help_text(job: Callable) -> str:
    return inspect.getdoc(job).replace("``", "")


def _format_job_list(subjects: JobGroups) -> str:
    lines = []
    for subject, jobs in subjects.items():
        lines += [
            "",
            f"{subject}:",
            *[
                f"  {job.__name__:29}{_get_help_text(job).splitlines()[0]}"
                for job in jobs
            ],
        ]
    return "\n".join(lines)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = typing.get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        flag = "--" + name.replace("_", "-")
        type_hint = type_hints[name]
        if type_hint is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag,
                type=next(iter(typing.get_args(type_hint)), type_hint),
                nargs="*" if typing.get_origin(type_hint) is Sequence else None,
                default=default,
                help=None if default is None else "default: %(default)s",
            )
