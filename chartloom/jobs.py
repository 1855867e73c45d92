"""Registry of jobs by name. A job is a public function that takes ``spark`` and ``source`` and returns a DataFrame."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from chartloom import analytics, extracts, models, payloads, plans, quality, streaming

Job = Callable[..., DataFrame]


def _find_jobs() -> Iterator[tuple[str, Job]]:
    for package in (extracts, plans, payloads, quality, analytics, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "source"]:
                    yield name, function


JOBS: dict[str, Job] = dict(_find_jobs())
