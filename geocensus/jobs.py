"""Job discovery. A job is any public function in `plans` or `streaming` that takes (spark, data_dir)."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from geocensus import plans, streaming


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def writes_output(job: Callable[..., DataFrame]) -> bool:
    """Return whether the job writes output, as indicated by an `out_dir` parameter."""
    return "out_dir" in inspect.signature(job).parameters
