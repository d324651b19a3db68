"""Streaming cleaning and catalogue refresh over arriving raw film rows.

Raw rows may arrive in any ``row_seq`` order.  A streaming aggregate keyed by
film id keeps, in the checkpoint, the typed row with the lowest ``row_seq``
seen so far; ``min`` over a struct led by ``row_seq`` is that row, and it is
combined on the map side, so a hot id costs one state row.  Every
micro-batch re-applies the row rules to the ids whose first row changed and
merges the outcome by id: a film is added, replaced, or removed when a
lower-``row_seq`` row that fails the rules arrives.  Both tables lie in hash
buckets, and a micro-batch rewrites only the buckets of its ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.operators import catalogue as cat
from marquee.operators import cleaning
from marquee.sources.keyed import KeyedTable
from marquee.streaming.common import start_batches

CATALOGUE_WITH_SOURCE = T.StructType(
    schemas.FILM_CATALOGUE.fields + [T.StructField("from_raw", T.BooleanType(), True)])


def clean_table(root: str) -> KeyedTable:
    return KeyedTable(root, schemas.CLEAN_FILMS, ["id"])


def catalogue_table(root: str) -> KeyedTable:
    return KeyedTable(root, CATALOGUE_WITH_SOURCE, ["id"])


def first_rows(raw: DataFrame) -> DataFrame:
    """Streaming aggregate: the typed first row of every non-null film id."""
    typed = cleaning.typed_films(raw).where(F.col("id").isNotNull())
    values = [c for c in typed.columns if c not in ("row_seq", "id")]
    return typed.groupBy("id").agg(F.min(F.struct("row_seq", *values)).alias("_first"))


def _assess(batch: DataFrame, min_non_null: int) -> DataFrame:
    """The changed ids' first rows with ``_keep`` telling whether they pass."""
    rows = batch.select("id", "_first.*")
    counted = rows.withColumn("_values", cleaning.non_null_count(rows))
    keep = (F.col("title").isNotNull() & (F.col("_values") >= min_non_null)
            & F.coalesce(F.col("status") == F.lit(cleaning.RELEASED), F.lit(False)))
    assessed = counted.withColumn("_keep", keep).drop("status", "_values")
    return assessed.select(*schemas.CLEAN_COLUMNS, "_keep")


def clean_films_stream(raw: DataFrame, clean: KeyedTable, checkpoint: str,
                       min_non_null: int = cleaning.MIN_NON_NULL, available_now: bool = True) -> StreamingQuery:
    """Maintain the clean table keyed by id, with updates and deletes."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        assessed = _assess(batch, min_non_null)
        clean.merge(assessed.where(F.col("_keep")), touched=assessed)

    return start_batches(first_rows(raw), "clean_films", checkpoint, "update", handle, available_now)


def upsert_catalogue_stream(raw: DataFrame, catalogue: DataFrame, merged: KeyedTable, checkpoint: str,
                            min_non_null: int = cleaning.MIN_NON_NULL,
                            available_now: bool = True) -> StreamingQuery:
    """Merge films cleaned from arriving raw rows into the catalogue by id.

    ``catalogue`` is the starting state.  An id whose first row passes takes
    the clean film; an id whose first row fails goes back to its starting
    catalogue row (or is absent), so the final table equals the batch merge
    whatever the arrival order, and replaying a micro-batch changes nothing.
    """
    start = catalogue.drop("from_raw") if "from_raw" in catalogue.columns else catalogue

    # Committed before any row arrives, so that an empty stream leaves the catalogue as it was.
    if not merged.exists(raw.sparkSession):
        merged.merge(cat.to_catalogue_layout(start).withColumn("from_raw", F.lit(False)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        assessed = _assess(batch, min_non_null)
        kept = cat.to_catalogue_layout(assessed.where(F.col("_keep"))).withColumn("from_raw", F.lit(True))
        failed = assessed.where(~F.col("_keep")).select("id")
        restored = cat.to_catalogue_layout(start.join(failed, "id", "inner")).withColumn("from_raw", F.lit(False))
        merged.merge(kept.unionByName(restored), touched=assessed)

    return start_batches(first_rows(raw), "upsert_catalogue", checkpoint, "update", handle, available_now)
