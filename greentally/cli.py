"""CLI: `python -m greentally JOB --data DIR [--out DIR] [--option VALUE ...]`.

Each job is a subcommand, and each of its keyword arguments is an option.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain
from typing import Any

from greentally.catalog import JOB_GROUPS, Job
from greentally.session import build_session
from greentally.sinks.folders import replace_table

EXIT_NOT_PUBLISHED = 3

JobGroups = Mapping[str, Sequence[Job]]


def main(argv: Sequence[str] | None = None, subjects: JobGroups = JOB_GROUPS) -> int:
    """Run one job. Return exit code 3 if it completed but left any output unpublished."""
    options = vars(build_parser(subjects).parse_args(argv))
    job, master, save_path, show_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("greentally").setLevel(logging.INFO)

    with _capture_logged_errors() as errors:
        result_df = job(build_session(master), **options)
    if save_path:
        result_df = replace_table(result_df, save_path)
    if show_rows:
        result_df.show(show_rows, truncate=60)
    return EXIT_NOT_PUBLISHED if errors else 0


def build_parser(subjects: JobGroups = JOB_GROUPS) -> argparse.ArgumentParser:
    """Build the argument parser, deriving a subcommand from each job's signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="greentally",
        epilog=_format_job_list(subjects),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        required=True, metavar="JOB", help="one of those below; each has its own --help"
    )
    for job in chain.from_iterable(subjects.values()):
        subparser = subparsers.add_parser(job.__name__, description=inspect.getdoc(job))
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _format_job_list(subjects: JobGroups) -> str:
    lines = []
    for group_name, jobs in subjects.items():
        lines.append(f"\n{group_name}:")
        lines += [
            f"  {job.__name__:31}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        ]
    return "\n".join(lines)


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--data", dest="data_dir", required=True, help="folder of the raw tables"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "out_dir":
            parser.add_argument(
                "--out", dest=name, required=True, help="folder of the outputs"
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            required = parameter.default is parameter.empty
            parser.add_argument(
                "--" + name.replace("_", "-"),
                type=partial(_option_value, parameter.annotation),
                required=required,
                default=argparse.SUPPRESS,
                metavar="TEXT" if parameter.annotation is str else "JSON",
                help=None if required else f"default: {parameter.default}",
            )
    parser.add_argument(
        "--save", metavar="PATH", help="store the returned rows as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")


def _option_value(annotation: Any, text: str) -> Any:
    if annotation is str:
        return text
    try:
        value = json.loads(text)
        if hasattr(annotation, "_fields"):
            return (
                annotation(**value) if isinstance(value, dict) else annotation(*value)
            )
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {text!r}: {error}") from error
    return value


@contextmanager
def _capture_logged_errors() -> Iterator[list[logging.LogRecord]]:
    """Capture error log records. Jobs log an error for each output they do not publish."""
    errors = []
    handler = logging.Handler(logging.ERROR)
    handler.emit = errors.append
    logging.getLogger("greentally").addHandler(handler)
    try:
        yield errors
    finally:
        logging.getLogger("greentally").removeHandler(handler)
