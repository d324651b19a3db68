"""Multi-criteria film search over the catalogue.

Patterns are regular expressions matched anywhere in the pipe-joined text of
a column, ignoring case with Unicode case folding.  Every filter is a plain
predicate, so Catalyst fuses them and pushes what it can into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ordering import number_in_order
from marquee.operators.ranking import MIN_BUDGET_MUSD, TOP_N, rank_films, with_metrics

# Genre patterns of the science fiction action preset.
SCI_FI_ACTION = ("Science Fiction", "Action")


def matches(col: str, pattern: str) -> Column:
    """Case-insensitive (Unicode) regex search; a null column never matches."""
    return F.coalesce(F.col(col).rlike("(?iu)" + pattern), F.lit(False))


def search_condition(genres: list[str] | tuple[str, ...] | None = None, cast: str | None = None,
                     director: str | None = None, min_rating: float | None = None) -> Column:
    """AND of the given filters; empty lists and patterns disable theirs."""
    cond = F.lit(True)
    for g in genres or ():
        if g:
            cond = cond & matches("genres", g)
    if cast:
        cond = cond & matches("cast", cast)
    if director:
        cond = cond & matches("director", director)
    if min_rating is not None:
        cond = cond & F.coalesce(F.col("vote_average") >= F.lit(float(min_rating)), F.lit(False))
    return cond


def search_films(df: DataFrame, genres: list[str] | tuple[str, ...] | None = None,
                 cast: str | None = None, director: str | None = None,
                 min_rating: float | None = None, sort_by: str = "vote_average",
                 ascending: bool = False) -> DataFrame:
    """Every catalogue column of the matching films, with their 1-based position.

    Sorted by ``sort_by`` with nulls last in either direction and ties by ascending id;
    an unknown sort column orders by id alone.  There is no limit.
    """
    found = df.where(search_condition(genres, cast, director, min_rating))
    order: list[Column] = []
    if sort_by in df.columns:
        key = F.col(sort_by)
        order.append(key.asc_nulls_last() if ascending else key.desc_nulls_last())
    order.append(F.col("id").asc())
    numbered = number_in_order(found, order, "position")
    return numbered.select(F.col("position").cast("int").alias("position"), *df.columns)


def search_genres_cast(df: DataFrame, actor: str, genres: tuple[str, ...] = SCI_FI_ACTION) -> DataFrame:
    """Preset: science fiction action films with the actor, best rated first."""
    return search_films(df, genres=list(genres), cast=actor, sort_by="vote_average", ascending=False)


def search_cast_director(df: DataFrame, actor: str, director: str) -> DataFrame:
    """Preset: films with the actor directed by the director, shortest first."""
    return search_films(df, cast=actor, director=director, sort_by="runtime", ascending=True)


def search_ranked_by_roi(df: DataFrame, genres: list[str] | None = None, cast: str | None = None,
                         director: str | None = None, min_rating: float | None = None,
                         n: int = TOP_N) -> DataFrame:
    """Search, then the n matches with the highest return on investment."""
    found = with_metrics(df.where(search_condition(genres, cast, director, min_rating)))
    return rank_films(found, "roi_percent", False, n, F.col("budget_musd") >= MIN_BUDGET_MUSD)
