"""Which films the next extraction run fetches, and in what order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import responses as R
from marquee.operators.ordering import number_in_order


def plan_next_run(known: DataFrame, responses: DataFrame) -> DataFrame:
    """(position, film_id, last_found_at) for every film of ``known`` (``film_id``, repeats and nulls allowed).

    Films whose details were never found come first, then those found longest ago, ties by id.
    A film that the service no longer has is left out: its latest attempt that was answered, by
    ``fetched_at`` and then ``response_id``, says not found.  Attempts are summed up per film before
    they meet the known films, and copies of an attempt change nothing.
    """
    answered = (R.parse_bodies(responses.where(F.col("endpoint") == R.DETAILS))
                .where(F.col("valid") | (F.col("status_code") == 404)))
    seen = answered.groupBy("film_id").agg(
        F.max(F.when(F.col("valid"), F.col("fetched_at"))).alias("last_found_at"),
        F.max_by("valid", F.struct("fetched_at", "response_id")).alias("exists"))
    films = known.where("film_id IS NOT NULL").select("film_id").distinct().join(seen, "film_id", "left")
    todo = films.where(F.coalesce("exists", F.lit(True))).drop("exists")
    order = [F.col("last_found_at").asc_nulls_first(), F.col("film_id").asc()]
    return number_in_order(todo, order).select("position", "film_id", "last_found_at")
