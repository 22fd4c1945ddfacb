"""Registry of all archive jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from feedforge import models, plans, streaming

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    """Check whether a function is public, takes ``spark`` and ``archive`` first, and returns a DataFrame."""
    signature = inspect.signature(function)
    takes_archive = list(signature.parameters)[:2] == ["spark", "archive"]
    return (
        takes_archive
        and signature.return_annotation == "DataFrame"
        and not function.__name__.startswith("_")
    )


def _discover_jobs() -> Iterator[Job]:
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).values()
            yield from filter(_is_job, filter(inspect.isfunction, members))


JOBS: dict[str, Job] = {job.__name__: job for job in _discover_jobs()}
