"""Best and worst film rankings over the catalogue.

Each ranking filters, drops nulls in its ranking column, sorts with ties by
id and keeps the first n films.  Sort plus limit plans as a per-partition top-n
(TakeOrderedAndProject), so no ranking sorts the whole table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.metrics import profit, roi
from marquee.operators.ordering import number_top, number_top_per_group

# Columns every ranking returns, after its rank.
RANKING_COLUMNS = (
    "id", "title", "release_date", "budget_musd", "revenue_musd", "profit_musd",
    "roi_percent", "vote_average", "vote_count", "popularity",
)

# Ranking thresholds: ROI rankings need a budget of at least 10 million,
# rating rankings at least 10 votes; rankings keep 10 films by default.
MIN_BUDGET_MUSD = 10.0
MIN_VOTES = 10
TOP_N = 10

Predicate = Column | Callable[[DataFrame], Column] | None


def with_metrics(df: DataFrame) -> DataFrame:
    """Add profit_musd and roi_percent (a percentage, not a multiple)."""
    return df.withColumns({"profit_musd": profit(), "roi_percent": roi()})


def rank_films(df: DataFrame, column: str = "revenue_musd", ascending: bool = False,
               n: int = TOP_N, predicate: Predicate = None,
               display_columns: list[str] | None = None) -> DataFrame:
    """Generic ranking: optional predicate, non-null ``column``, sort, first n.

    ``predicate`` is a Column or a function of the DataFrame returning one; a
    predicate that is null for a row excludes it.  Requested display columns
    that do not exist are skipped.
    """
    films = with_metrics(df) if "roi_percent" not in df.columns else df
    if predicate is not None:
        cond = predicate(films) if callable(predicate) else predicate
        films = films.where(cond)
    films = films.where(F.col(column).isNotNull())
    key = F.col(column).asc() if ascending else F.col(column).desc()
    wanted = list(display_columns) if display_columns is not None else list(RANKING_COLUMNS)
    shown = [c for c in wanted if c in films.columns and c != "rank"]
    ranked = number_top(films, [key, F.col("id").asc()], n, "rank")
    return ranked.select("rank", *shown)


@dataclass(frozen=True)
class Ranking:
    """A named ranking preset: column, direction and optional row filter."""
    column: str
    ascending: bool
    predicate: Callable[[], Column] | None = None


def _positive(c: str) -> Callable[[], Column]:
    return lambda: F.col(c) > 0


# The twelve best and worst rankings, in report order.
RANKINGS: dict[str, Ranking] = {
    "highest_revenue": Ranking("revenue_musd", False),
    "lowest_revenue": Ranking("revenue_musd", True, _positive("revenue_musd")),
    "highest_budget": Ranking("budget_musd", False),
    "lowest_budget": Ranking("budget_musd", True, _positive("budget_musd")),
    "highest_profit": Ranking("profit_musd", False),
    "lowest_profit": Ranking("profit_musd", True),
    "highest_roi": Ranking("roi_percent", False, lambda: F.col("budget_musd") >= MIN_BUDGET_MUSD),
    "lowest_roi": Ranking("roi_percent", True, lambda: F.col("budget_musd") >= MIN_BUDGET_MUSD),
    "most_voted": Ranking("vote_count", False),
    "highest_rated": Ranking("vote_average", False, lambda: F.col("vote_count") >= MIN_VOTES),
    "lowest_rated": Ranking("vote_average", True, lambda: F.col("vote_count") >= MIN_VOTES),
    "most_popular": Ranking("popularity", False),
}


def ranking(df: DataFrame, name: str, n: int = TOP_N) -> DataFrame:
    """One of the preset rankings by name."""
    r = RANKINGS[name]
    pred = r.predicate() if r.predicate else None
    return rank_films(df, r.column, r.ascending, n, pred)


def ranking_projection(df: DataFrame) -> DataFrame:
    """The narrow projection all rankings read, with both metrics."""
    needed = [c for c in RANKING_COLUMNS if c in df.columns]
    return with_metrics(df.select(*needed)) if "roi_percent" not in df.columns else df.select(*needed)


def all_rankings(df: DataFrame, n: int = TOP_N) -> DataFrame:
    """All twelve rankings in one table, labelled by category.

    One scan: each film is repeated for the categories it qualifies for, and every task
    keeps the first ``n`` of each category before any row is shuffled.
    """
    entries = []
    for name, r in RANKINGS.items():
        value = F.col(r.column).cast("double")
        entry = F.struct(F.lit(name).alias("category"), (value if r.ascending else F.lit(None).cast("double")).alias("low"),
                         (F.lit(None).cast("double") if r.ascending else value).alias("high"))
        qualifies = value.isNotNull() & (r.predicate() if r.predicate else F.lit(True))
        entries.append(F.when(qualifies, entry))
    films = ranking_projection(df)
    entered = films.select("*", F.explode(F.array_compact(F.array(*entries))).alias("_entry")).select("*", "_entry.*")
    top = number_top_per_group(entered, ["category"], [F.asc("low"), F.desc("high"), F.asc("id")], n, "rank")
    return top.select("category", "rank", *[c for c in RANKING_COLUMNS if c in films.columns and c != "rank"])
