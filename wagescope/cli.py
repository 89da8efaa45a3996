"""Command-line interface to list jobs, run a single job, or run the study on raw sources."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wagescope import plans
from wagescope.errors import InputError, StageError
from wagescope.plans.study import STAGES, run_study
from wagescope.runtime.session import build_session
from wagescope.sources.csv_files import MULTI_LINE_SETTING
from wagescope.sources.results import ResultFolder
from wagescope.streaming import jobs as streaming_jobs

PREVIEW_ROWS = 20


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    batch_modules = [importlib.import_module(module.name) for module in module_infos]
    return {
        name: function
        for module in (*batch_modules, streaming_jobs)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if an input is missing or a stage fails."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (InputError, StageError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wagescope", description="Clean, profile and model job postings on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "list", help="name every job and say what it does"
    ).set_defaults(command=_list)

    run = subparsers.add_parser(
        "run", help="run one job on the tables of a data folder"
    )
    run.add_argument("job", choices=find_jobs(), metavar="JOB")
    run.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    run.add_argument("--table", help="the table that profile_unknown_table reads")
    run.set_defaults(command=_run)

    study = subparsers.add_parser("study", help="clean, profile and model raw sources")
    study.add_argument(
        "--source", action="append", default=[], type=_named_path, metavar="NAME=PATH"
    )
    study.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=STAGES,
        help="the stages to run; all by default",
    )
    study.set_defaults(command=_study)

    for subparser in (run, study):
        subparser.add_argument(
            "--output", required=True, help="the folder for the results"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--split-csv",
            action="store_true",
            help="read a large CSV file in many tasks, if no field spans lines",
        )
    return parser


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(
        options.master, {MULTI_LINE_SETTING: "false"} if options.split_csv else None
    )


def _named_path(argument: str) -> tuple[str, str]:
    name, _, path = argument.partition("=")
    if not (name and path):
        raise argparse.ArgumentTypeError("a source is given as NAME=PATH")
    return name, path


def _list(_: argparse.Namespace) -> None:
    jobs = find_jobs()
    for name, job in jobs.items():
        print(name.ljust(max(map(len, jobs))), inspect.getdoc(job).splitlines()[0])


def _run(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    job = find_jobs()[options.job]
    cli_args = {"output_dir": options.output, "table": options.table}
    kwargs = {
        name: value
        for name, value in cli_args.items()
        if value and name in inspect.signature(job).parameters
    }
    ResultFolder(spark, options.output).write_table(
        "result", job(spark, options.data, **kwargs)
    ).show(PREVIEW_ROWS)


def _study(options: argparse.Namespace) -> None:
    folder = ResultFolder(_create_session(options), options.output)
    run_study(dict(options.source), folder, options.stages).show(PREVIEW_ROWS)
