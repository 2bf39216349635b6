"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import sys
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from turnout.catalogue import Job, jobs
from turnout.files import Folder
from turnout.session import build_session, tune_shuffle_partitions
from turnout.sinks.editions import Output
from turnout.sinks.tables import publish_table
from turnout.sources.tables import InputError, Inputs
from turnout.workspace import estimate_size_bytes


class _ShuffleSizingInputs(Inputs):
    """Tunes shuffle partitions to the total size of the inputs opened so far, ignoring unread tables."""

    def __init__(self, data_dir: str, **elsewhere: str):
        self.sizes: dict[str, int] = {}

    def opened(self, name: str, df: DataFrame) -> None:
        self.add_size(df.sparkSession, name, estimate_size_bytes(df))

    def add_size(self, spark: SparkSession, name: str, size_bytes: int) -> None:
        self.sizes[name] = size_bytes
        tune_shuffle_partitions(spark, sum(self.sizes.values()))


def build_parser(catalogue: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="turnout", description="Audience and geographic analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    where_parser = subparsers.add_parser(
        "where", help="Print the folders that hold an output's current edition."
    )
    where_parser.add_argument("path")
    where_parser.add_argument(
        "--superseded",
        action="store_true",
        help="print the folders that are no longer needed",
    )
    catalogue = catalogue or jobs()
    for name, job in sorted(
        catalogue.items(), key=lambda item: (".steps." in item[1].__module__, item[0])
    ):
        summary = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=summary.splitlines()[0].replace("%", "%%"), description=summary
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--table",
            action="append",
            nargs=2,
            default=[],
            metavar=("NAME", "PATH"),
            help="take this input table from another path, such as an earlier job's output",
        )
        job_parser.add_argument(
            "--output",
            help="folder to publish to; without it the first rows are only printed",
        )
        if _publishes_outputs(job):
            job_parser.add_argument(
                "--save-result",
                action="store_true",
                help=f"also publish the rows as {name}_result",
            )
        for parameter in _get_job_options(job):
            _add_option(job_parser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, catalogue: Mapping[str, Job] | None = None
) -> int:
    """Run one command and return its exit status."""
    options = build_parser(catalogue).parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    if options.command == "where":
        output = Output(spark, options.path)
        for path in output.superseded() if options.superseded else output.paths():
            print(path)
        return 0 if output.edition else 1
    try:
        _run_job(spark, options.job, options)
    except InputError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_job(spark: SparkSession, job: Job, options: argparse.Namespace) -> None:
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_options(job)
    }
    inputs = _ShuffleSizingInputs(options.input, **dict(options.table))
    for name, path in job_kwargs.items():
        if name.endswith(("folder", "file")) and path:
            if not (source := Folder(spark, path)).has(""):
                raise InputError(
                    f"Unusable input: the {name.rpartition('_')[2]} {path} is missing."
                )
            inputs.add_size(spark, name, source.size(""))
    if _publishes_outputs(job):
        result = job(spark, inputs, output_dir=options.output, **job_kwargs)
        table_name = f"{job.__name__}_result" if options.save_result else None
    else:
        result = job(spark, inputs, **job_kwargs)
        table_name = job.__name__
    if unused_overrides := inputs.elsewhere.keys() - inputs.sizes.keys():
        raise InputError(
            f"{job.__name__} has run without reading a table called {', '.join(sorted(unused_overrides))}."
        )
    if options.output and table_name:
        result = publish_table(result, options.output, table_name)
    result.show(truncate=40)


def _publishes_outputs(job: Job) -> bool:
    """Return whether the job writes its own outputs, which may differ from the DataFrame it returns."""
    return "output_dir" in inspect.signature(job).parameters


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    _spark, _data_dir, *parameters = inspect.signature(job).parameters.values()
    return [parameter for parameter in parameters if parameter.name != "output_dir"]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter, inferring its type from the default value."""
    match parameter.default:
        case bool():
            kwargs = {"action": argparse.BooleanOptionalAction}
        case date():
            kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
        case int() | float():
            kwargs = {"type": type(parameter.default)}
        case (int() | float(), int() | float()):
            kwargs = {"type": float, "nargs": 2, "metavar": ("LOW", "HIGH")}
        case tuple():
            kwargs = {"nargs": "*"}
        case _:
            kwargs = {}
    flag = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )
