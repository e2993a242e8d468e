"""Run a job from the command line: ``python -m halfstar JOB INPUT [--option VALUE ...]``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from halfstar.jobs import find_jobs
from halfstar.runtime.session import build_session


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Run one of the library's jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.split("\n")[0].replace("%", "%%"),
            description=description,
        )
        command.set_defaults(job=job)
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[1:]:
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name)
            else:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=(
                        parameter.annotation
                        if parameter.annotation in (int, float)
                        else str
                    ),
                    default=parameter.default,
                    # Without an explicit directory, the published output would be deleted with the scratch space.
                    required=parameter.name == "output",
                    help=(
                        "the folder to publish to"
                        if parameter.name == "output"
                        else "default: %(default)s"
                    ),
                )
        command.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
        command.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="result rows to print (default: 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(jobs or find_jobs()).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("save_result")
    n_rows_to_show = options.pop("show")
    spark = build_session()
    result_df = job(spark, **options)
    if result_path:
        result_df.write.parquet(result_path)
        result_df = spark.read.parquet(result_path)
    result_df.show(n_rows_to_show, truncate=80)
