"""Discovery of the jobs that run on a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tablewood import plans, streaming


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in alphabetical order.

    A job is any public function, other than a reader, whose first parameters are
    ``spark, data_dir``.
    """
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(
                inspect.getmembers(importlib.import_module(module_info.name), _is_job)
            )
    return dict(sorted(jobs.items()))


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith(("_", "read_", "stream_"))
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
