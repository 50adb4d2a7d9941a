"""Command-line interface: ``python -m indexmill <job> <folders> [options]``.

Directories and simple job parameters are passed as CLI arguments. Structured settings are read
from the TOML file passed to ``--settings``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from indexmill.jobs import JOBS
from indexmill.runtime import build_session
from indexmill.settings_file import SECTION_PARSERS, read_settings

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run one of ``jobs``, show or save its result, and return the exit status."""
    args = _build_parser(jobs).parse_args(argv)
    _start_logging(args.log_file)
    job = jobs[args.job]
    try:
        spark_conf = dict(setting.split("=", 1) for setting in args.conf)
        result_df = job(
            build_session(f"indexmill {args.job}", spark_conf),
            **_get_job_arguments(job, args),
        )
        if args.save:
            result_df.write.save(args.save, args.save_format, header=True)
        else:
            result_df.show(args.show, truncate=60)
    except Exception:
        log.exception("The job %s failed", args.job)
        return 1
    return 0


def _get_job_arguments(job: Callable, args: argparse.Namespace) -> dict:
    parameters = inspect.signature(job).parameters
    settings = read_settings(args.settings) if args.settings else {}
    if unused := sorted(settings.keys() - parameters.keys()):
        log.warning(
            "The job %s does not use the settings %s", args.job, ", ".join(unused)
        )
    return {
        name: value
        for name, value in (vars(args) | settings).items()
        if name in parameters
    }


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--settings",
        type=Path,
        metavar="FILE",
        help="TOML file of rules, layouts and link terms",
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common.add_argument(
        "--log-file",
        type=Path,
        metavar="FILE",
        help="also append the log to this local file",
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    common.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder instead",
    )
    common.add_argument(
        "--save-format", choices=("parquet", "json", "csv"), default="parquet"
    )
    parser = argparse.ArgumentParser(
        "indexmill", description="Run a job on Spark, and show or save its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, parents=[common], help=doc.splitlines()[0], description=doc
        )
        _add_parameters(subparser, job)
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        option = "--" + name.replace("_", "-")
        default = parameter.default
        if name == "spark" or name in SECTION_PARSERS:
            continue
        if default is parameter.empty:
            parser.add_argument(name)
        elif isinstance(default, bool):
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=default
            )
        elif isinstance(default, tuple):
            parser.add_argument(
                option, nargs="+", default=default, help="default: %(default)s"
            )
        elif default is None:
            parser.add_argument(option)
        else:
            parser.add_argument(
                option, type=type(default), default=default, help="default: %(default)s"
            )


def _start_logging(log_file: Path | None) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if log_file:
        log_file.parent.mkdir(parents=True, exist_ok=True)
        handlers.append(logging.FileHandler(log_file, encoding="utf-8"))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s",
        handlers=handlers,
        force=True,
    )
    logging.getLogger(__package__).setLevel(logging.INFO)
