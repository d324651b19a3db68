"""Aggregates that need more than one step: an exact median that scales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ordering import number_in_order


def exact_median(df: DataFrame, group: list[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of non-null ``value`` per group (mean of the two middle
    values for an even count); groups without values are absent.

    All values are numbered in one global order of group and value, a range-partitioned sort
    that splits a large group over many tasks.  A group's first number and its count, combined
    before they are shuffled, tell the numbers of its middle values, which are then looked up.
    """
    values = df.select(*group, F.col(value).alias("_value")).where(F.col("_value").isNotNull())
    placed = number_in_order(values, [*[F.asc(c) for c in group], F.asc("_value")], "_place")
    spans = placed.groupBy(*group).agg(F.min("_place").alias("_start"), F.count(F.lit(1)).alias("_count"))
    middle = spans.select(*group, F.explode(F.array(
        F.col("_start") + F.floor((F.col("_count") - 1) / 2),
        F.col("_start") + F.floor(F.col("_count") / 2))).alias("_place"))
    return middle.join(placed.select("_place", "_value"), "_place").groupBy(*group).agg(F.avg("_value").alias(name))
