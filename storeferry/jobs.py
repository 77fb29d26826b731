"""Job discovery. Jobs are public functions identified by their first two parameter names."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from storeferry.functions.dates import DateWindow, parse_day
from storeferry.plans.cursors import Run

Job = Callable[..., DataFrame]

_PACKAGES = ("plans", "sources", "quality", "reports", "models", "streaming")

# Parsers for string arguments, keyed by the job parameter's type annotation.
_PARSERS = {
    "int": int,
    "float": float,
    "str": str,
    "date": parse_day,
    "DateWindow": lambda text: DateWindow.parse(*text.partition(",")[::2]),
    "Sequence[Run]": lambda text: [Run(parse_day(day)) for day in text.split(",")],
}


def batch_jobs() -> dict[str, Job]:
    """Return jobs taking ``(spark, source)``, keyed by name, e.g. ``reports.sales.vat_summary``."""
    return _discover_jobs("spark", "source")


def stream_jobs() -> dict[str, Job]:
    """Return jobs taking ``(landing, output)`` folders, keyed by name."""
    return _discover_jobs("landing", "output")


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def parameters(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)


def arguments(job: Job, settings: Mapping[str, str]) -> dict[str, object]:
    """Parse string settings into keyword arguments for a batch job.

    Raises ``ValueError`` if an argument is unknown or a required one is missing.
    """
    _, _, *params = inspect.signature(job).parameters.values()
    parsers = {
        p.name: _PARSERS.get(p.annotation.removesuffix(" | None")) for p in params
    }
    if unknown := [name for name in settings if not parsers.get(name)]:
        raise ValueError(f"{job.__name__} takes no {unknown[0]}")
    if missing := [
        p.name for p in params if p.default is p.empty and p.name not in settings
    ]:
        raise ValueError(f"{job.__name__} needs its {missing[0]}")
    return {name: parsers[name](text) for name, text in settings.items()}


def _discover_jobs(*leading_params: str) -> dict[str, Job]:
    jobs_by_name = {}
    for package in _PACKAGES:
        paths = importlib.import_module(f"{__package__}.{package}").__path__
        for module_info in pkgutil.iter_modules(paths, prefix=f"{package}."):
            module = importlib.import_module(f"{__package__}.{module_info.name}")
            for name, func in inspect.getmembers(module, inspect.isfunction):
                is_local_public = (
                    func.__module__ == module.__name__ and not name.startswith("_")
                )
                returns_df = func.__annotations__.get("return") == "DataFrame"
                if (
                    is_local_public
                    and returns_df
                    and tuple(parameters(func)[:2]) == leading_params
                ):
                    jobs_by_name[f"{module_info.name}.{name}"] = func
    return jobs_by_name
