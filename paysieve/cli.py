"""Command-line interface: ``python -m paysieve JOB DATA_DIR [options]``.

A job's keyword-only arguments are exposed as its command-line options.
"""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from paysieve import plans, streaming
from paysieve.runtime.session import STARTUP_SETTINGS

Job = Callable[..., DataFrame]

_OPTION_HELP = {
    "output": "folder for the job's tables; without it nothing outlasts this run",
    "interval": "keep following the input at this interval, such as '1 hour', instead of stopping when caught up",
}


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs, keyed by name. A job is a function that takes ``(spark, data_dir)``."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if inspect.getfullargspec(job).args == ["spark", "data_dir"]
    }


def find_jobs() -> dict[str, Job]:
    """Discover all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(importlib.import_module(module.name))
    return dict(sorted(jobs.items()))


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="paysieve", description="Run a data job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder, not the screen",
        )
        for option, default in (job.__kwdefaults__ or {}).items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=str if default is None else type(default),
                default=default,
                help=_OPTION_HELP.get(option, "default: %(default)s"),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named on the command line. ``jobs`` defaults to the payments jobs."""
    options = vars(build_parser(jobs or find_jobs()).parse_args(argv))
    job = options.pop("job")
    data_dir = options.pop("data_dir")
    save_path = options.pop("save")
    spark = (
        SparkSession.builder.appName(f"paysieve {job.__name__}")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    result_df = job(spark, data_dir, **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(50, truncate=60)
