"""Discover the built-in queries: public functions that take a SparkSession and a data location."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date
from numbers import Real

from pyspark.sql import DataFrame, SparkSession

from tillworks.errors import JobError

QUERY_PACKAGES = ("models", "plans", "quality", "reports", "streaming", "learning")

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Return all functions whose first two parameters are ``spark, data_dir``, keyed by name."""
    queries = {}
    for package_name in QUERY_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = function
    return queries


def parse_settings(query: Query, settings: Iterable[str]) -> dict:
    """Turn texts like ``as_of=2026-06-30`` into keyword arguments of the same types as the query's defaults.

    A query that reports as of some date gets today's, unless the texts give another.
    """
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
        if isinstance(parameter.default, Real | date | tuple)
    }
    kwargs = {"as_of": date.today()} if "as_of" in defaults else {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise JobError(
                f"{query.__name__} has no setting {name}; it has: {', '.join(defaults) or 'none'}"
            )
        kwargs[name] = _coerce_setting(defaults[name], raw_value)
    return kwargs


def _coerce_setting(default, raw_value: str):
    if isinstance(default, tuple):
        return tuple(_coerce_setting(default[0], part) for part in raw_value.split(","))
    return (
        date.fromisoformat(raw_value)
        if isinstance(default, date)
        else type(default)(raw_value)
    )
