"""Small general-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, explode, lit, when


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so it is evaluated once per row, however many downstream filters reference it.

    Catalyst inlines a projected expression into every filter it pushes down, which repeats
    expensive parsing. Wrapping it in a single-row generator blocks that predicate pushdown.
    """
    return explode(array(expr))


def parse_bigint(text: Column) -> Column:
    """Parse all of ``text`` as a 64-bit integer (optional sign, ASCII digits), or return null if invalid."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def coalesce_zero(col_name: str) -> Column:
    """Replace nulls in the named column with 0, e.g. after an outer join to a table of counts."""
    return coalesce(col_name, lit(0)).alias(col_name)
