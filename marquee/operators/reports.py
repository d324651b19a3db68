"""Grouped reports over the catalogue.

Every report is a partial aggregate, a shuffle of the partial results on the
group key, and a final aggregate, so a hot key (one director, actor or
collection holding many films) is combined on the map side before it moves.
Sums of only nulls are 0; means of only nulls stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.metrics import FRANCHISE, STANDALONE, franchise_type, roi
from marquee.functions.numbers import round2, sum0
from marquee.functions.text import split_literal, split_names, strip_ws
from marquee.operators.aggregates import exact_median
from marquee.operators.names import explode_names
from marquee.operators.ordering import number_in_order, number_top, number_top_per_group
from marquee.operators.ranking import TOP_N

# Approximate median accuracy: quantiles within k / 10000 ranks.
APPROX_ACCURACY = 10_000


def explode_column(df: DataFrame, column: str, alias: str, keep: list[str], empty: bool = False) -> DataFrame:
    """One row per stripped name of a pipe-joined column; ``empty`` keeps names without characters."""
    names = F.transform(split_literal(F.col(column)), strip_ws) if empty else split_names(F.col(column))
    return df.where(F.col(column).isNotNull()).select(*keep, F.explode(names).alias(alias))


def _round_cols(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: round2(F.col(c)) for c in cols})


def _type_means(df: DataFrame) -> DataFrame:
    typed = df.select(
        franchise_type().alias("type"), "id", "revenue_musd", "budget_musd", "popularity",
        "vote_average", roi().alias("roi_percent"),
    )
    return typed


def _type_order() -> Column:
    """Standalone films first, as in the comparison chart."""
    return F.when(F.col("type") == F.lit(STANDALONE), F.lit(0)).otherwise(F.lit(1))


def franchise_vs_standalone(df: DataFrame) -> DataFrame:
    """Franchise against standalone films: means, exact median ROI and counts, rounded to 2."""
    typed = _type_means(df)
    means = typed.groupBy("type").agg(
        F.avg("revenue_musd").alias("revenue_musd"),
        F.avg("budget_musd").alias("budget_musd"),
        F.avg("popularity").alias("popularity"),
        F.avg("vote_average").alias("vote_average"),
        F.count(F.lit(1)).alias("movie_count"),
    )
    medians = exact_median(typed, ["type"], "roi_percent", "roi_percent")
    out = means.join(medians, "type", "left").select(
        "type", "revenue_musd", "roi_percent", "budget_musd", "popularity", "vote_average", "movie_count")
    return _round_cols(out, ["revenue_musd", "roi_percent", "budget_musd", "popularity", "vote_average"]) \
        .orderBy(_type_order())


def approx_franchise_roi_median(df: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As franchise_vs_standalone with an approximate (sketch) median ROI."""
    typed = _type_means(df)
    out = typed.groupBy("type").agg(
        F.avg("revenue_musd").alias("revenue_musd"),
        F.percentile_approx("roi_percent", 0.5, accuracy).alias("roi_percent"),
        F.avg("budget_musd").alias("budget_musd"),
        F.avg("popularity").alias("popularity"),
        F.avg("vote_average").alias("vote_average"),
        F.count(F.lit(1)).alias("movie_count"),
    )
    return _round_cols(out, ["revenue_musd", "roi_percent", "budget_musd", "popularity", "vote_average"]) \
        .orderBy(_type_order())


def _top_by_revenue(grouped: DataFrame, key: str, n: int, rounded: list[str]) -> DataFrame:
    top = number_top(grouped, [F.col("total_revenue_musd").desc(), F.col(key).asc()], n, "rank")
    return _round_cols(top, rounded)


def top_franchises(df: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n collections with the highest total revenue, with counts, totals and means."""
    grouped = (df.where(F.col("belongs_to_collection").isNotNull())
                 .groupBy(F.col("belongs_to_collection").alias("franchise"))
                 .agg(F.count(F.lit(1)).alias("movie_count"),
                      sum0(F.col("budget_musd")).alias("total_budget_musd"),
                      F.avg("budget_musd").alias("mean_budget_musd"),
                      sum0(F.col("revenue_musd")).alias("total_revenue_musd"),
                      F.avg("revenue_musd").alias("mean_revenue_musd"),
                      F.avg("vote_average").alias("mean_rating")))
    rounded = ["total_budget_musd", "mean_budget_musd", "total_revenue_musd", "mean_revenue_musd", "mean_rating"]
    return _top_by_revenue(grouped, "franchise", n, rounded).select(
        "rank", "franchise", "movie_count", *rounded[:2], *rounded[2:])


def _people_report(df: DataFrame, column: str, key: str, n: int, empty: bool = False) -> DataFrame:
    names = explode_column(df, column, key, ["revenue_musd", "vote_average"], empty)
    grouped = names.groupBy(key).agg(
        F.count(F.lit(1)).alias("movie_count"),
        sum0(F.col("revenue_musd")).alias("total_revenue_musd"),
        F.avg("vote_average").alias("mean_rating"),
    )
    return _top_by_revenue(grouped, key, n, ["total_revenue_musd", "mean_rating"]).select(
        "rank", key, "movie_count", "total_revenue_musd", "mean_rating")


def top_directors(df: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n directors with the highest total revenue; co-directors each get full revenue."""
    return _people_report(df, "director", "director", n, empty=True)


def director_yearly_output(df: DataFrame) -> DataFrame:
    """Per director and release year: films, total revenue and mean rating.

    Co-directors each get full revenue, and a film that names someone twice counts twice.
    """
    dated = df.where(F.col("release_date").isNotNull()).withColumn("year", F.year("release_date"))
    names = explode_column(dated, "director", "director", ["year", "revenue_musd", "vote_average"], empty=True)
    return names.groupBy("director", "year").agg(
        F.count(F.lit(1)).alias("movie_count"),
        sum0(F.col("revenue_musd")).alias("total_revenue_musd"),
        F.avg("vote_average").alias("mean_rating"),
    )


def top_collections_by_roi(df: DataFrame, min_films: int = 2) -> DataFrame:
    """Franchises by median return on investment, of those with ``min_films`` films that have one."""
    films = df.where(F.col("belongs_to_collection").isNotNull()).select(
        F.col("belongs_to_collection").alias("franchise"), roi().alias("roi_percent"))
    counts = (films.where(F.col("roi_percent").isNotNull()).groupBy("franchise")
              .agg(F.count(F.lit(1)).alias("movie_count")).where(F.col("movie_count") >= min_films))
    medians = counts.join(exact_median(films, ["franchise"], "roi_percent", "median_roi_percent"), "franchise")
    order = [F.desc("median_roi_percent"), F.asc("franchise")]
    return number_in_order(medians, order, "rank").select(
        F.col("rank").cast("int").alias("rank"), "franchise", "movie_count", "median_roi_percent")


def sequel_performance(df: DataFrame) -> DataFrame:
    """Each dated franchise film with its change in revenue and rating from the film before it.

    Films are numbered in one global order of franchise, date and id, and meet the film one
    number below.  No franchise is gathered in one task, however many films it has.
    """
    films = df.where(F.col("belongs_to_collection").isNotNull() & F.col("release_date").isNotNull()).select(
        F.col("belongs_to_collection").alias("franchise"), "id", "title", "release_date", "revenue_musd", "vote_average")
    placed = number_in_order(films, [F.asc("franchise"), F.asc("release_date"), F.asc("id")], "place")
    starts = placed.groupBy("franchise").agg(F.min("place").alias("start"))
    before = placed.select((F.col("place") + 1).alias("place"), F.col("franchise").alias("_franchise"),
                           F.col("revenue_musd").alias("_revenue"), F.col("vote_average").alias("_rating"))
    both = placed.join(starts, "franchise").join(before, "place", "left")
    same = F.col("franchise") == F.col("_franchise")
    change = (F.col("revenue_musd") - F.col("_revenue")) / F.col("_revenue") * 100
    return both.select(
        "franchise", (F.col("place") - F.col("start") + 1).cast("int").alias("instalment"), "id", "title",
        "release_date", "revenue_musd", F.when(same & (F.col("_revenue") > 0), change).alias("revenue_change_percent"),
        F.when(same, F.col("vote_average") - F.col("_rating")).alias("rating_change"))


def top_actors(df: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n actors (first five billed names per film) with the highest total revenue."""
    return _people_report(df, "cast", "actor", n)


def top_companies(df: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n production companies with the highest total revenue of their films."""
    return _people_report(df, "production_companies", "company", n)


def country_revenue_report(df: DataFrame) -> DataFrame:
    """Per production country: films, budget and revenue totals, mean rating."""
    names = explode_column(df, "production_countries", "country", ["budget_musd", "revenue_musd", "vote_average"])
    return names.groupBy("country").agg(
        F.count(F.lit(1)).alias("movie_count"),
        sum0(F.col("budget_musd")).alias("total_budget_musd"),
        sum0(F.col("revenue_musd")).alias("total_revenue_musd"),
        F.avg("vote_average").alias("mean_rating"),
    )


def top_films_per_genre(df: DataFrame, n: int = 3) -> DataFrame:
    """Within each genre, the n films with the highest revenue (ties by id)."""
    films = df.where(F.col("genres").isNotNull() & F.col("revenue_musd").isNotNull())
    per_genre = films.select("id", "title", "revenue_musd",
                             F.explode(F.array_distinct(split_names(F.col("genres")))).alias("genre"))
    top = number_top_per_group(per_genre, ["genre"], [F.col("revenue_musd").desc(), F.col("id").asc()], n)
    return top.select("genre", "rank", "id", "title", "revenue_musd")


def _dated_money(df: DataFrame) -> DataFrame:
    return df.where(F.col("release_date").isNotNull() & F.col("budget_musd").isNotNull()
                    & F.col("revenue_musd").isNotNull())


def _trend_aggs() -> list[Column]:
    return [F.avg("budget_musd").alias("avg_budget"), F.sum("budget_musd").alias("total_budget"),
            F.avg("revenue_musd").alias("avg_revenue"), F.sum("revenue_musd").alias("total_revenue")]


def yearly_trends(df: DataFrame) -> DataFrame:
    """Per release year: mean and total budget and revenue of films with all three values."""
    return (_dated_money(df).groupBy(F.year("release_date").alias("year")).agg(*_trend_aggs())
            .orderBy("year"))


def genre_yearly_trends(df: DataFrame) -> DataFrame:
    """Per release year and genre: films, mean and total budget and revenue."""
    films = _dated_money(df).where(F.col("genres").isNotNull())
    per_genre = films.select(F.year("release_date").alias("year"), "budget_musd", "revenue_musd",
                             F.explode(F.array_distinct(split_names(F.col("genres")))).alias("genre"))
    return per_genre.groupBy("year", "genre").agg(F.count(F.lit(1)).alias("movie_count"), *_trend_aggs())


def franchise_yearly_trends(df: DataFrame) -> DataFrame:
    """Per release year and type: films, mean and total budget and revenue."""
    films = _dated_money(df).select(F.year("release_date").alias("year"), franchise_type().alias("type"),
                                    "budget_musd", "revenue_musd")
    return films.groupBy("year", "type").agg(F.count(F.lit(1)).alias("movie_count"), *_trend_aggs())


def language_report(df: DataFrame) -> DataFrame:
    """Per original language: films, mean rating, total revenue and exact median ROI."""
    films = df.select("original_language", "revenue_musd", "vote_average", roi().alias("roi_percent"))
    key = F.coalesce(F.col("original_language"), F.lit("")).alias("_lang_key")
    keyed = films.select("*", F.col("original_language").isNull().alias("_lang_null"), key)
    groups = ["_lang_key", "_lang_null"]
    main = keyed.groupBy(*groups).agg(
        F.first("original_language").alias("original_language"),
        F.count(F.lit(1)).alias("movie_count"),
        F.avg("vote_average").alias("mean_rating"),
        sum0(F.col("revenue_musd")).alias("total_revenue_musd"),
    )
    medians = exact_median(keyed, groups, "roi_percent", "median_roi_percent")
    return main.join(medians, groups, "left").select(
        "original_language", "movie_count", "mean_rating", "total_revenue_musd", "median_roi_percent")


def summary_statistics(df: DataFrame) -> DataFrame:
    """One-row overview of the catalogue; nothing is rounded.

    Genres are exploded in place (one row per film and genre, or one row for
    a film without genres) so a single aggregate computes both the per-film
    figures, read from each film's first row only, and the distinct genres.
    """
    fmt = "yyyy-MM-dd 00:00:00"
    films = df.select("release_date", "revenue_musd", "budget_musd", "vote_average", "popularity",
                      "belongs_to_collection",
                      F.posexplode_outer(split_literal(F.col("genres"))).alias("_pos", "_genre"))
    first = F.coalesce(F.col("_pos") == 0, F.lit(True))

    def once(c: str) -> Column:
        return F.when(first, F.col(c))

    totals = films.agg(
        F.count_if(first).alias("total_movies"),
        F.min("release_date").alias("_first"),
        F.max("release_date").alias("_last"),
        sum0(once("revenue_musd")).alias("total_revenue_musd"),
        sum0(once("budget_musd")).alias("total_budget_musd"),
        F.avg(once("revenue_musd")).alias("avg_revenue_musd"),
        F.avg(once("budget_musd")).alias("avg_budget_musd"),
        F.avg(once("vote_average")).alias("avg_rating"),
        F.avg(once("popularity")).alias("avg_popularity"),
        F.count_distinct("_genre").alias("unique_genres"),
        F.count_if(first & F.col("belongs_to_collection").isNotNull()).alias("franchise_movies"),
        F.count_if(first & F.col("belongs_to_collection").isNull()).alias("standalone_movies"),
    )
    date_range = F.when(F.col("_first").isNotNull(), F.concat(
        F.date_format("_first", fmt), F.lit(" to "), F.date_format("_last", fmt)))
    return totals.select(
        "total_movies", date_range.alias("date_range"), "total_revenue_musd", "total_budget_musd",
        "avg_revenue_musd", "avg_budget_musd", "avg_rating", "avg_popularity",
        F.col("unique_genres").cast("bigint").alias("unique_genres"), "franchise_movies", "standalone_movies",
    )


def roi_by_genre(df: DataFrame) -> DataFrame:
    """Mean ROI and entry count per genre; ``negative`` flags a mean below zero."""
    films = df.select("genres", roi().alias("roi_percent")).where(F.col("roi_percent").isNotNull())
    per_genre = explode_column(films, "genres", "genre", ["roi_percent"], empty=True)
    out = per_genre.groupBy("genre").agg(F.avg("roi_percent").alias("mean_roi_percent"),
                                         F.count(F.lit(1)).alias("movie_count"))
    return out.withColumn("negative", F.col("mean_roi_percent") < 0).orderBy("mean_roi_percent", "genre")


def popularity_trend(df: DataFrame, points: int = 100) -> DataFrame:
    """Least-squares line of popularity on rating at evenly spaced ratings."""
    rows = df.where(F.col("title").isNotNull() & F.col("popularity").isNotNull()
                    & F.col("vote_average").isNotNull() & F.col("vote_count").isNotNull())
    fit = rows.agg(
        F.count(F.lit(1)).alias("_n"),
        F.regr_slope("popularity", "vote_average").alias("slope"),
        F.regr_intercept("popularity", "vote_average").alias("intercept"),
        F.min("vote_average").alias("_lo"), F.max("vote_average").alias("_hi"),
    ).where(F.col("_n") > 0)
    spaced = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    rating = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    degenerate = F.col("_lo") == F.col("_hi")
    slope = F.when(~degenerate, F.col("slope"))
    intercept = F.when(~degenerate, F.col("intercept"))
    return spaced.select(
        F.col("point").cast("int").alias("point"), rating.alias("rating"),
        (slope * rating + intercept).alias("trend_popularity"),
        slope.alias("slope"), intercept.alias("intercept"),
    )


def approx_distinct_names(df: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Estimated distinct names per list column, from one scan.

    HyperLogLog sketches of 2^14 registers have a relative error of about 0.8%, and count
    a few dozen names exactly.
    """
    return explode_names(df).groupBy("attribute").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", lg_registers)).alias("distinct_names"))


__all__ = [
    "FRANCHISE", "STANDALONE", "franchise_vs_standalone", "approx_franchise_roi_median", "top_franchises",
    "top_directors", "director_yearly_output", "top_collections_by_roi", "sequel_performance", "top_actors",
    "top_companies", "country_revenue_report", "top_films_per_genre",
    "yearly_trends", "genre_yearly_trends", "franchise_yearly_trends", "language_report",
    "summary_statistics", "roi_by_genre", "popularity_trend", "approx_distinct_names", "explode_column",
]
