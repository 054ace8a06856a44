"""Registry of the reference SQL for the built-in reports, keyed by report name."""

from tallymill.plans import (
    batches_sql,
    graph_sql,
    links_sql,
    steps_sql,
    streams_sql,
    titles_sql,
    visits_sql,
)
from tallymill.plans.catalog import REPORTS

REPORT_SQL: dict[str, str] = {
    name: getattr(module, name.upper())
    for name, report in REPORTS.items()
    for module in (
        titles_sql,
        links_sql,
        graph_sql,
        visits_sql,
        batches_sql,
        streams_sql,
        steps_sql,
    )
    if module.__name__ == f"{report.__module__}_sql" and hasattr(module, name.upper())
}
