"""Registry of the built-in reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import (
    batches,
    graph,
    links,
    models,
    steps,
    streams,
    titles,
    visits,
)

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    name: member
    for module in (titles, links, graph, visits, batches, streams, models, steps)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
