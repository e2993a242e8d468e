"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from halfstar import plans, streaming

INPUT_PARAMETERS = ("data_dir", "input_dir", "path")


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` and ``streaming`` that take a session followed by an input path."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                first_param, second_param, *_ = [
                    *inspect.signature(function).parameters,
                    None,
                    None,
                ]
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if (
                    is_public_definition
                    and first_param == "spark"
                    and second_param in INPUT_PARAMETERS
                ):
                    jobs[name] = function
    return jobs


def reads_parquet_tables(job: Callable[..., DataFrame]) -> bool:
    """Return whether the job reads the Parquet input tables rather than raw text files."""
    return "data_dir" in inspect.signature(job).parameters
