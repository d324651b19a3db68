"""Filling missing catalogue values from landed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import cleaning
from marquee.operators import responses as R
from marquee.operators.catalogue import to_catalogue_layout

# Names that come with the number of people they were taken from, which must be of the same document.
_SIZES = {"cast": "cast_size", "director": "crew_size"}
_NEVER_FILLED = ("id", "origin_country")


def document_values(responses: DataFrame) -> DataFrame:
    """(film_id, fetched_at, response_id) and the catalogue values of every found document.

    Values read as in the catalogue: money in millions, zeros and placeholders null, names joined.
    Those of the other endpoint are null.  A document that landed twice gives two equal rows.
    """
    found = R.parse_bodies(responses).where("valid").withColumn("_summary", R.credit_columns(F.col("_credits")))
    details = [F.col("_details")[f.name].alias(f.name) for f in schemas.DETAILS.fields if f.name != "id"]
    is_credits = F.col("endpoint") == R.CREDITS
    credits = [F.when(is_credits, F.col("_summary")[f.name]).alias(f.name) for f in schemas.CREDIT_SUMMARY.fields]
    keys = F.struct("film_id", "fetched_at", "response_id").alias("_document")
    typed = cleaning.typed_films(found.select(keys, F.col("film_id").alias("id"), *details, *credits))
    flat = to_catalogue_layout(typed, keep=("_document",))
    return flat.select("_document.*", *[f.name for f in schemas.FILM_CATALOGUE if f.name not in _NEVER_FILLED])


def fill_gaps(catalogue: DataFrame, responses: DataFrame) -> DataFrame:
    """Every catalogue row with its nulls filled, and ``filled_columns``, the names of those that were.

    A null takes the value of the film's latest document that has one for that column, so a row may
    draw on several documents; ties go to the highest ``response_id``.  The latest values are picked
    by partial aggregates, so a film with very many documents sends one row per map task.  Sizes of
    cast and crew follow the names when these are filled.  Film ids and ``origin_country`` stay.
    """
    columns = [f.name for f in schemas.FILM_CATALOGUE]
    fillable = [c for c in columns if c not in _NEVER_FILLED]
    latest = F.struct("fetched_at", "response_id")

    def newest(c: str):
        value = F.struct(c, _SIZES[c]) if c in _SIZES else F.struct(c)
        return F.max_by(value, F.when(F.col(c).isNotNull(), latest)).alias(f"_{c}")

    known = document_values(responses).groupBy("film_id").agg(*[newest(c) for c in fillable])
    rows = catalogue.select(*columns).join(known, F.col("id") == F.col("film_id"), "left")
    filled = {c: F.coalesce(F.col(c), F.col(f"_{c}")[c]) for c in fillable}
    for names, size in _SIZES.items():
        new = F.col(names).isNull() & F.col(f"_{names}").isNotNull()
        filled[size] = F.when(new, F.col(f"_{names}")[size]).otherwise(filled[size])
    was_filled = [F.when(F.col(c).isNull() & filled[c].isNotNull(), F.lit(c)) for c in fillable]
    return rows.select(*[filled.get(c, F.col(c)).alias(c) for c in columns],
                       F.array_compact(F.array(*was_filled)).alias("filled_columns"))
