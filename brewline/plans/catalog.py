"""Catalog of predefined queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

import brewline.plans
import brewline.reports


def dataset_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries that take a Spark session and a dataset directory."""
    return _find_functions_by_signature(brewline.plans, ["spark", "data_dir"])


def table_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the reports whose only required input is the orders from a serving table."""
    return _find_functions_by_signature(brewline.reports, ["orders"])


def sql_definition(query: Callable[..., DataFrame]) -> str | None:
    """Return a dataset query's reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def _find_functions_by_signature(
    package: ModuleType, expected_params: list[str]
) -> dict[str, Callable[..., DataFrame]]:
    matches = {}
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required_params = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            if (
                required_params == expected_params
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                matches[name] = function
    return matches
