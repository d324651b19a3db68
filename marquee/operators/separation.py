"""How many shared films link each actor to a given one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import split_names
from marquee.session import fresh_path, save


def busiest_actor(cast: DataFrame) -> str | None:
    """The actor in the most films of ``cast`` (``id``, ``actor``), ties to the first name."""
    first = cast.groupBy("actor").count().orderBy(F.desc("count"), "actor").first()
    return first and first.actor


def actor_separation(films: DataFrame, start: str | None = None) -> DataFrame:
    """``actor`` and ``distance`` from ``start`` (default: the busiest actor) for all who can be reached.

    A breadth-first search over films and the names in their ``cast``.  Each step takes the films
    of the actors reached last, whose other actors come next, so that pairs of actors are never
    listed and no film is taken twice.  Every step is written before the next one begins; the
    search ends with a step that reaches nobody.  Actors in no film, a null cast or blank names
    reach nobody and are absent.
    """
    spark = films.sparkSession
    left = save(films.select("id", F.explode(F.array_distinct(split_names(F.col("cast")))).alias("actor")), "cast")
    start = start if start is not None else busiest_actor(left)
    reached = left.where(F.col("actor") == F.lit(start)).select("actor").distinct()
    path, distance = fresh_path(spark, "separation"), 0
    while True:
        step = f"{path}/distance={distance}"
        reached.write.parquet(step)
        last = spark.read.schema(reached.schema).parquet(step)
        if last.isEmpty():
            break
        theirs = save(left.join(last, "actor", "left_semi").select("id").distinct(), "reached-films")
        # Anyone nearer than the actors reached last has no films left.
        reached = left.join(theirs, "id", "left_semi").select("actor").distinct().join(last, "actor", "left_anti")
        left = save(left.join(theirs, "id", "left_anti"), "cast")
        distance += 1
    return spark.read.schema("actor string, distance int").parquet(path)
