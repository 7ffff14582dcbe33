"""Command-line interface: ``python -m fleetlens JOB --input DIR --output DIR``.

A job's keyword parameters are exposed as CLI options. If a job does not write its own output, its result is
published as a Parquet table named after the job.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from fleetlens.errors import FleetError
from fleetlens.jobs import Job, get_all_jobs, get_job_summary
from fleetlens.session import build_session
from fleetlens.sources.scratch import output_folder, scratch_scope
from fleetlens.sources.versions import publish_table
from fleetlens.streaming.runner import Pace

_OPTION_TYPES = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    date: {"type": date.fromisoformat},
    tuple: {"nargs": "+"},
}
# DataFrame parameters that the CLI builds from a repeatable option, mapped to (flag, column names).
_TABLE_OPTIONS = {
    "names": ("--sensor", ("human_name",)),
    "pairs": ("--pair", ("human_name", "prod_name")),
}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    if "data_dir" in parameters:
        parser.add_argument(
            "--input",
            dest="data_dir",
            required=True,
            help="the folder of the input tables",
        )
    parser.add_argument(
        "--output", dest="output_dir", required=True, help="the folder to publish in"
    )
    if "pace" in parameters:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            default=Pace.files_per_batch,
            help="default: %(default)s",
        )
        parser.add_argument(
            "--every",
            help="keep running and look for new files this often, such as '5 minutes'",
        )
    for name, parameter in parameters.items():
        if name in _TABLE_OPTIONS:
            flag, columns = _TABLE_OPTIONS[name]
            parser.add_argument(
                flag, dest=name, action="append", nargs=len(columns), metavar=columns
            )
        elif (option_kwargs := _OPTION_TYPES.get(type(parameter.default))) is not None:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **option_kwargs,
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetlens", description="Spark jobs for a fleet of cellular sensors."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(get_all_jobs().items()):
        job_parser = subparsers.add_parser(
            name, help=get_job_summary(job), description=inspect.getdoc(job)
        )
        job_parser.set_defaults(job=job)
        _add_job_arguments(job_parser, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and clean up its intermediate tables."""
    parameters = inspect.signature(args.job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "pace" in parameters:
        job_kwargs["pace"] = Pace(args.files_per_batch, args.every)
    for name, (_, columns) in _TABLE_OPTIONS.items():
        if job_kwargs.get(name):
            job_kwargs[name] = spark.createDataFrame(job_kwargs[name], columns)
    output_dir = output_folder(spark, args.output_dir)
    with scratch_scope(spark):
        result_df = args.job(spark, **job_kwargs)
        if "output_dir" not in parameters:
            publish_table(result_df, f"{output_dir}/{args.job.__name__}")


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fleetlens").setLevel(logging.INFO)
    try:
        run(SparkSession.getActiveSession() or build_session(), args)
    except FleetError as error:
        print(f"fleetlens: {error}", file=sys.stderr)
        return 1
    return 0
