"""The catalogue over time, from its first state and the refreshes merged into it.

A refresh replaces the films that it lists and adds new ones; all others stay.  Of a film
listed repeatedly in one refresh, the lowest ``refresh_row`` counts.  Films are compared with
their own earlier rows only, so a film's few refreshes are all that one group ever holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.ordering import number_in_order

#: A change in one of these starts a new version of a film.
TRACKED = ("title", "budget_musd", "revenue_musd", "popularity", "vote_average", "vote_count")

_COLUMNS = [f.name for f in schemas.FILM_CATALOGUE.fields]


def _states(catalogue: DataFrame, refreshes: DataFrame, columns: list[str]) -> DataFrame:
    """The film's first state, with a null ``refreshed_at``, and one row per refresh that lists it."""
    listed = Window.partitionBy("id", "refreshed_at").orderBy("refresh_row")
    fresh = (refreshes.withColumn("_n", F.row_number().over(listed)).where("_n = 1")
             .select("refreshed_at", *columns))
    first = catalogue.select(F.lit(None).cast("timestamp_ntz").alias("refreshed_at"), *columns)
    return first.unionByName(fresh)


def _in_time() -> Window:
    return Window.partitionBy("id").orderBy(F.asc_nulls_first("refreshed_at"))


def film_history(catalogue: DataFrame, refreshes: DataFrame) -> DataFrame:
    """One row per film and period in which its ``TRACKED`` values stayed the same.

    ``valid_from`` is null for the first state of the catalogue, ``valid_to`` for the latest version.
    """
    values = F.struct(*TRACKED)
    states = _states(catalogue, refreshes, ["id", *TRACKED]).withColumn("_before", F.lag(values).over(_in_time()))
    starts = states.where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    return starts.select(
        "id", F.row_number().over(_in_time()).alias("version"), F.col("refreshed_at").alias("valid_from"),
        F.lead("refreshed_at").over(_in_time()).alias("valid_to"), *TRACKED)


def _differing(before: Column) -> Column:
    return F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(before[c]), F.lit(c)) for c in _COLUMNS]))


def catalogue_changes(catalogue: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Per refresh and film in the catalogue after it: added, replaced or unchanged, and what differs.

    The refresh times are few, so every film is matched with those from its first on.
    """
    states = _states(catalogue, refreshes, _COLUMNS).withColumn("_before", F.lag(F.struct(*_COLUMNS)).over(_in_time()))
    changed = F.when(F.col("_before").isNotNull(), _differing(F.col("_before"))).otherwise(F.array().cast("array<string>"))
    listed = states.select("id", "refreshed_at", F.col("_before").isNull().alias("_new"), changed.alias("_changed"))
    films = listed.groupBy("id").agg(
        F.min("refreshed_at").alias("_first"), F.bool_or(F.col("refreshed_at").isNull()).alias("_old"),
        F.map_from_entries(F.collect_list(F.when(F.col("refreshed_at").isNotNull(), F.struct(
            "refreshed_at", F.struct("_new", "_changed"))))).alias("_listed"))
    times = refreshes.agg(F.array_sort(F.collect_set("refreshed_at")).alias("_times"))
    rows = films.join(F.broadcast(times)).select("id", "_first", "_old", "_listed", F.explode("_times").alias("refreshed_at"))
    met = F.try_element_at("_listed", F.col("refreshed_at"))
    names = F.coalesce(met["_changed"], F.array().cast("array<string>"))
    change = F.when(met["_new"], "added").when(F.size(names) > 0, "replaced").otherwise("unchanged")
    return rows.where(F.col("_old") | (F.col("refreshed_at") >= F.col("_first"))).select(
        "refreshed_at", "id", change.alias("change"), names.alias("changed_columns"))


def latest_catalogue(catalogue: DataFrame, refreshes: DataFrame) -> DataFrame:
    """The catalogue after all refreshes."""
    latest = Window.partitionBy("id").orderBy(F.desc_nulls_last("refreshed_at"))
    states = _states(catalogue, refreshes, _COLUMNS)
    return states.withColumn("_n", F.row_number().over(latest)).where("_n = 1").select(*_COLUMNS)


def popularity_movements(catalogue: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Per refresh, every film's place by popularity and how many places it gained since the one before.

    Films without popularity have no place; ties go to the smaller id.  All catalogues are numbered
    in one range-partitioned order, so that no task has to sort a whole catalogue; the place is the
    number less that of the refresh's first film.  Of each refresh only that one row is broadcast.
    """
    times = refreshes.agg(F.array_sort(F.collect_set("refreshed_at")).alias("_times"))
    states = (_states(catalogue, refreshes, ["id", "title", "popularity"])
              .select("id", "title", "popularity", F.col("refreshed_at").alias("_from"),
                      F.lead("refreshed_at").over(_in_time()).alias("_until")))
    first = F.array(F.lit(None).cast("timestamp_ntz"))
    steps = states.where("popularity IS NOT NULL").join(F.broadcast(times)).select(
        "id", "title", "popularity", "_from", "_until", F.posexplode(F.concat(first, "_times")).alias("_step", "refreshed_at"))
    valid = steps.where("(_from IS NULL OR refreshed_at >= _from) AND (_until IS NULL OR _step = 0 OR refreshed_at < _until)")
    order = [F.col("_step").asc(), F.col("popularity").desc(), F.col("id").asc()]
    placed = number_in_order(valid.drop("_from", "_until"), order, "_number")
    starts = placed.groupBy("_step").agg(F.min("_number").alias("_start"))
    ranked = placed.join(F.broadcast(starts), "_step").withColumn("rank", F.col("_number") - F.col("_start") + 1)
    own = Window.partitionBy("id").orderBy("_step")
    before = F.when(F.lag("_step").over(own) == F.col("_step") - 1, F.lag("rank").over(own))
    return ranked.withColumn("previous_rank", before).where("_step > 0").select(
        "refreshed_at", "id", "title", "popularity", "rank", "previous_rank",
        (F.col("previous_rank") - F.col("rank")).alias("places_gained"))
