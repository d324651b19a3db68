"""Mix document sources to target weights by systematic sampling, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import WORD_PATTERN, save

#: About how many documents are numbered together.
_BUCKET_ROWS = 20_000


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How many copies of each document a mix of ``share`` times all words takes.

    Sources, in code point order with null last, take ``weights`` in turn.  Each gets its part of
    the words by weight, at most ``most`` times its own size; what that leaves goes to the others.
    Within a source every document expects ``target / source_size`` copies.  Running sums of these
    plus one random offset cross whole numbers, and each crossing is a copy.  Documents are taken
    in order of size, so a source's words come near its target whatever its longest texts.

    Returns ``id_col``, ``source_col``, ``size`` (words; 0 for null), ``source_size``, ``target``,
    ``copies`` and ``taken`` (words), a row for each input row, repeated rows included.  The same
    rows and ``seed`` give the same mix.
    """
    sized = save(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = _targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                   F.count("*").alias("docs")), weights, share, most, seed)
    # Numbering in two steps keeps a large source out of a single task: small buckets are
    # numbered inside, and each starts where the buckets before it end.
    rows = sized.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumns({
        "grade": F.floor(F.log2(F.col("size") + 1) * 4),
        "bucket": F.pmod(F.xxhash64("id", "size"), F.ceil(F.col("docs") / _BUCKET_ROWS))})
    buckets = rows.groupBy("nth", "grade", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("nth").orderBy("grade", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select("nth", "grade", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("nth", "grade", "bucket").orderBy("size", "id")
    place = F.col("before") + F.row_number().over(inside)
    return (rows.join(offsets, ["nth", "grade", "bucket"])
            .withColumn("place", place)
            .withColumn("copies", (F.floor(F.col("place") * F.col("rate") + F.col("offset"))
                                   - F.floor((F.col("place") - 1) * F.col("rate") + F.col("offset"))).cast("long"))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size",
                    "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def _targets(sources: DataFrame, weights: Sequence[float], share: float, most: float, seed: int) -> DataFrame:
    """Per source: its number, target words, copies expected of each document and random offset."""
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("nth") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    # Sources reach their limit in this order as the words given out per weight rise.
    rising = Window.orderBy(F.col("limit") / F.col("weight"), "nth")
    level = ((F.col("words") - F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("nth", F.row_number().over(turn) - 1).withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("words", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
            .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
            .select(F.col("source").alias("of"), "nth", "source_size", "docs", "target",
                    F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate"),
                    (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)).alias("offset")))
