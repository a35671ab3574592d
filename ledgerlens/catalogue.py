"""Registry of the predefined queries available from the CLI, keyed by name."""

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.jobs import queries as jobs
from ledgerlens.plans.cleaning import queries as cleaning
from ledgerlens.plans.dashboard import queries as dashboard
from ledgerlens.plans.flows import queries as flows
from ledgerlens.plans.learning import queries as learning
from ledgerlens.plans.quality import queries as quality
from ledgerlens.plans.reporting import queries as reporting
from ledgerlens.plans.risk import queries as risk
from ledgerlens.streaming import queries as streaming

QUERIES: Mapping[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        cleaning,
        quality,
        risk,
        flows,
        reporting,
        dashboard,
        learning,
        jobs,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def describe_queries() -> str:
    """Return one line per query with its name and docstring summary."""
    return "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )
