"""Every ready-made query by name. Each takes a session and the folder that holds the tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from streakline.audits import queries as audits
from streakline.jobs import queries as jobs
from streakline.models import queries as models
from streakline.plans import queries as plans
from streakline.streaming import queries as streaming

Query = Callable[..., DataFrame]


def _get_public_functions(module: ModuleType) -> dict[str, Query]:
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: function
        for name, function in functions
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES: dict[str, Query] = {
    name: query
    for module in (plans, streaming, jobs, audits, models)
    for name, query in _get_public_functions(module).items()
}
