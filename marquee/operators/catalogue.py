"""The catalogue layout and merging cleaned films into the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions.text import join_names


def to_catalogue_layout(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """List columns joined with a pipe (null when empty); other columns as they are.

    Columns outside the catalogue are dropped but for those in ``keep``.
    """
    out = {}
    for c in schemas.LIST_COLUMNS:
        if c in clean.columns and isinstance(clean.schema[c].dataType, T.ArrayType):
            out[c] = join_names(F.col(c))
    flat = clean.withColumns(out) if out else clean
    return flat.select(*keep, *[F.col(f.name).cast(f.dataType) for f in schemas.FILM_CATALOGUE.fields])


def upsert_catalogue(catalogue: DataFrame, clean: DataFrame) -> DataFrame:
    """Merge cleaned films into the catalogue by id.

    Clean films replace the catalogue row with the same id or are added; other
    catalogue rows stay unchanged.  ``from_raw`` marks rows taken from the
    clean films.  Merging the output again with the same clean films gives
    the same output.  The anti-join shuffles both sides on ``id``; adaptive
    execution broadcasts the clean side when it turns out small.
    """
    fresh = to_catalogue_layout(clean).withColumn("from_raw", F.lit(True))
    base = catalogue.drop("from_raw") if "from_raw" in catalogue.columns else catalogue
    kept = (to_catalogue_layout(base).join(fresh.select("id"), "id", "left_anti")
            .withColumn("from_raw", F.lit(False)))
    return fresh.unionByName(kept)
