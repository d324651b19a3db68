"""Datasets behind the catalogue charts; the package draws nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.metrics import profit
from marquee.operators.ordering import number_top
from marquee.operators.reports import franchise_vs_standalone

# Marker sizes of the rating chart: votes / max votes * 300 + 50.
MARKER_SCALE = 300.0
MARKER_BASE = 50.0
LABEL_CHARS = 20
NOTABLE = 3


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a global aggregate (exactly one row) to every row.

    A global aggregate always has one row, so broadcasting it is bounded no
    matter how large ``df`` grows, and no window moves ``df`` to one task.
    """
    return df.join(F.broadcast(one_row), how="inner")


def revenue_vs_budget(df: DataFrame) -> DataFrame:
    """Films with budget and revenue, their profit and the break-even line extent."""
    rows = df.where(F.col("title").isNotNull() & F.col("budget_musd").isNotNull()
                    & F.col("revenue_musd").isNotNull()).select("id", "title", "budget_musd", "revenue_musd")
    extent = rows.agg(F.greatest(F.max("budget_musd"), F.max("revenue_musd")).alias("break_even_max"))
    return attach_one_row(rows.withColumn("profit_musd", profit()), extent).select(
        "id", "title", "budget_musd", "revenue_musd", "profit_musd", "break_even_max")


def popularity_vs_rating(df: DataFrame) -> DataFrame:
    """Films with popularity, rating and votes, and a marker size scaled by votes."""
    rows = df.where(F.col("title").isNotNull() & F.col("popularity").isNotNull()
                    & F.col("vote_average").isNotNull() & F.col("vote_count").isNotNull()
                    ).select("id", "title", "popularity", "vote_average", "vote_count")
    most = rows.agg(F.max("vote_count").alias("_max_votes"))
    size = F.when(F.col("_max_votes") != 0,
                  F.col("vote_count") / F.col("_max_votes") * F.lit(MARKER_SCALE) + F.lit(MARKER_BASE))
    return attach_one_row(rows, most).select(
        "id", "title", "popularity", "vote_average", "vote_count", size.alias("marker_size"))


def notable_points(df: DataFrame, n: int = NOTABLE) -> DataFrame:
    """Labels for the top n points of the budget chart and of the rating chart."""
    money = df.where(F.col("title").isNotNull() & F.col("budget_musd").isNotNull()
                     & F.col("revenue_musd").isNotNull())
    rated = df.where(F.col("title").isNotNull() & F.col("popularity").isNotNull()
                     & F.col("vote_average").isNotNull() & F.col("vote_count").isNotNull())
    label = F.substring("title", 1, LABEL_CHARS)
    a = number_top(money, [F.col("revenue_musd").desc(), F.col("id").asc()], n, "place").select(
        F.lit("revenue_vs_budget").alias("chart"), "place", "id", label.alias("label"),
        F.col("budget_musd").alias("x"), F.col("revenue_musd").alias("y"))
    b = number_top(rated, [F.col("popularity").desc(), F.col("id").asc()], n, "place").select(
        F.lit("popularity_vs_rating").alias("chart"), "place", "id", label.alias("label"),
        F.col("vote_average").alias("x"), F.col("popularity").alias("y"))
    return a.unionByName(b)


def franchise_metrics_long(df: DataFrame) -> DataFrame:
    """Franchise and standalone means as one row per type and metric."""
    wide = franchise_vs_standalone(df)
    return wide.unpivot("type", ["revenue_musd", "budget_musd", "popularity", "vote_average"],
                        "metric", "value")
