"""Discovery of named queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from buycast import plans


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions in ``buycast.plans`` that return a DataFrame, keyed by name."""
    queries = {}
    for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_member = function.__module__ == info.name and not name.startswith(
                "_"
            )
            if (
                is_public_member
                and inspect.signature(function).return_annotation is DataFrame
            ):
                queries[name] = function
    return dict(sorted(queries.items()))
