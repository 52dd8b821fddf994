"""The queries that run over a folder of loaded tables, gathered from the packages' `queries` modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsift.analytics import queries as analytics
from tillsift.models import queries as models
from tillsift.operators import queries as operators
from tillsift.plans import queries as plans
from tillsift.quality import queries as quality


def get_table_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query by name. Each takes a session and the folder, and some a year after that."""
    return {
        name: member
        for module in (plans, quality, analytics, models, operators)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
