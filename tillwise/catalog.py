"""Discovery of the library's reports and jobs by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from tillwise import jobs, models, plans, streaming
from tillwise.streaming.job import StreamJob


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions that take ``(spark, data)``, keyed by name in package and module order."""
    return {
        name: member
        for name, member in _iter_public_members(plans, jobs, streaming, models)
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data"]
    }


def discover_stream_jobs() -> dict[str, type[StreamJob]]:
    """Return all concrete streaming jobs by name, e.g. ``stream_cart_reminders`` for ``CartReminders``."""
    return {
        "stream" + re.sub("[A-Z]", r"_\g<0>", name).lower(): member
        for name, member in _iter_public_members(streaming)
        if inspect.isclass(member)
        and issubclass(member, StreamJob)
        and not inspect.isabstract(member)
    }


def _iter_public_members(*packages: ModuleType) -> Iterator[tuple[str, object]]:
    for package in packages:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, member in inspect.getmembers(module):
                if getattr(
                    member, "__module__", None
                ) == module.__name__ and not name.startswith("_"):
                    yield name, member
