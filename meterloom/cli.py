"""Command-line interface with one subcommand per job and arguments generated from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from meterloom.jobs import landing, refresh
from meterloom.jobs.catalog import JOBS, Job, discover_jobs
from meterloom.rules import InvalidParameterError
from meterloom.session import build_session
from meterloom.sources.store import FORMAT_OPTIONS
from meterloom.streaming.runner import AVAILABLE_NOW, TriggerConfig

CLI_COMMANDS = discover_jobs(landing) | discover_jobs(refresh) | JOBS

# Exit codes in addition to 0 (success), 1 (unexpected error) and 2 (invalid argument).
EXIT_CHECK_FAILED = 3
EXIT_INTERRUPTED = 130

_DESCRIPTION = "Check, clean and integrate metering data."
_DEFAULT_VALUE_HELP = "default: %(default)s"
_PATH_ERROR_MESSAGES = {
    "PATH_NOT_FOUND": "is missing",
    "PATH_ALREADY_EXISTS": "exists already",
}


class _SummaryHandler(logging.StreamHandler):
    """Log handler that prints job summaries and tracks whether any was logged at WARNING or above."""

    success = True

    def emit(self, record: logging.LogRecord) -> None:
        self.success &= record.levelno < logging.WARNING
        super().emit(record)


def iso_date(text: str) -> date:
    """Parse a date in yyyy-MM-dd format."""
    return date.fromisoformat(text)


def iso_time(text: str) -> datetime:
    """Parse a timestamp in yyyy-MM-dd HH:mm format."""
    return datetime.fromisoformat(text)


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark config entry in key=value format."""
    key, value = text.split("=", 1)
    return key, value


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name)
    elif param_type is TriggerConfig:
        subparser.add_argument(
            "--every", help='keep running with this interval, such as "5 minutes"'
        )
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            default=AVAILABLE_NOW.files_per_batch,
            help=_DEFAULT_VALUE_HELP,
        )
    else:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type={date: iso_date, datetime: iso_time}.get(param_type, param_type),
            default=parameter.default,
            help=None if parameter.default is None else _DEFAULT_VALUE_HELP,
        )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def build_parser(
    jobs: Mapping[str, Job] = CLI_COMMANDS, about: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its subcommand help."""
    parser = argparse.ArgumentParser(prog="meterloom", description=about)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter)
        common = subparser.add_argument_group("options of every job")
        common.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to a new folder"
        )
        common.add_argument(
            "--format",
            choices=FORMAT_OPTIONS,
            default="parquet",
            help=_DEFAULT_VALUE_HELP,
        )
        common.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print; default: %(default)s",
        )
        common.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        common.add_argument(
            "--conf", type=setting, action="append", default=[], metavar="KEY=VALUE"
        )
    return parser


def _save_result(df: DataFrame, path: str, file_format: str) -> DataFrame:
    if file_format == "csv":
        df = df.withColumns(
            {name: to_json(name) for name, dtype in df.dtypes if "<" in dtype}
        )
    options = FORMAT_OPTIONS[file_format]
    df.write.save(path, file_format, mode="errorifexists", **options)
    return df.sparkSession.read.load(path, file_format, df.schema, **options)


def _run_job(job: Job, args: argparse.Namespace) -> None:
    if "every" in args:
        args.pace = TriggerConfig(args.files_per_batch, args.every)
    spark = build_session(args.master, {"spark.log.level": "ERROR", **dict(args.conf)})
    result = job(
        spark,
        **{
            parameter.name: getattr(args, parameter.name)
            for parameter in _get_job_parameters(job)
        },
    )
    if args.save:
        result = _save_result(result, args.save, args.format)
    if args.show > 0:
        result.show(args.show, truncate=60)


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = CLI_COMMANDS,
    about: str = _DESCRIPTION,
) -> int:
    """Run one job, save or print its result, and return the exit code."""
    parser = build_parser(jobs, about)
    args = parser.parse_args(argv)
    logger = logging.getLogger("meterloom")
    handler = _SummaryHandler()
    logger.setLevel(logging.INFO)
    logger.addHandler(handler)
    try:
        _run_job(jobs[args.command], args)
    except AnalysisException as error:
        if error.getCondition() not in _PATH_ERROR_MESSAGES:
            raise
        (path,) = error.getMessageParameters().values()
        parser.error(f"{path} {_PATH_ERROR_MESSAGES[error.getCondition()]}")
    except InvalidParameterError as error:
        parser.error(str(error))
    except KeyboardInterrupt:
        return EXIT_INTERRUPTED
    finally:
        logger.removeHandler(handler)
    return 0 if handler.success else EXIT_CHECK_FAILED
