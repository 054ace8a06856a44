"""Grouped counts and integer summary statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

# Names of the integer statistics, in reporting order.
STATISTICS = ("Mean", "Sum", "Min", "Max", "Var")


def count_by(df: DataFrame, *keys: str | Column, name: str = "cnt") -> DataFrame:
    """Count rows per key. Map-side partial aggregation prevents hot keys from causing skew."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def integer_stats(df: DataFrame, column: str) -> DataFrame:
    """Return one row of ``Count, Mean, Sum, Min, Max, Var`` for an integer column.

    The result is empty if the column has no non-null values. ``Mean`` is truncated to an integer.
    ``Var`` is the mean squared deviation from the truncated ``Mean``, also truncated: the values
    4, 3 and 1 give a mean of 2 and a variance of 2. Squares are summed as 38-digit decimals, so
    a single pass gives exact results.
    """
    value = col(column).cast("bigint")
    decimal_value = value.cast("decimal(19,0)")
    totals = df.agg(
        F.count(value).alias("Count"),
        F.sum(value).alias("Sum"),
        F.min(value).alias("Min"),
        F.max(value).alias("Max"),
        F.sum(decimal_value * decimal_value).alias("squares"),
    )
    count, total, mean = (
        col(name).cast("decimal(19,0)") for name in ("Count", "Sum", "Mean")
    )
    sum_squared_deviations = col("squares") - mean * (total + total - count * mean)
    return (
        totals.filter("Count > 0")
        .withColumn("Mean", expr("Sum div Count"))
        .withColumn(
            "Var",
            ((sum_squared_deviations - sum_squared_deviations % count) / count).cast(
                "bigint"
            ),
        )
        .select("Count", *STATISTICS)
    )


def unpivot_stats(stats: DataFrame) -> DataFrame:
    """Unpivot the result of :func:`integer_stats` into five ``stat, value`` rows, in reporting order."""
    return stats.unpivot([], list(STATISTICS), "stat", "value")
