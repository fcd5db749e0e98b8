"""Job discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from coursekeep import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``plans`` and ``streaming``, keyed by name.

    A job is a public function whose first two parameters are ``spark`` and ``input_dir``.
    """
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }
