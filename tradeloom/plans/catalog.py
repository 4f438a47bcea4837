"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tradeloom.plans import (
    archive,
    chains,
    clustering,
    crawl,
    encoding,
    executions,
    messages,
    online,
    reference,
    releases,
    scoring,
    streams,
    symbols,
)

PLAN_MODULES = (
    streams,
    chains,
    releases,
    online,
    messages,
    executions,
    encoding,
    clustering,
    scoring,
    archive,
    symbols,
    reference,
    crawl,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in PLAN_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
}
