"""Discover the built-in jobs: every public function that takes `(spark, source_dir)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quaymart import analytics, audits, models, plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "source_dir"] and not function.__name__.startswith("_")


def jobs() -> dict[str, Job]:
    """Return the jobs keyed by name, in package order."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, audits, analytics, streaming, models)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }
