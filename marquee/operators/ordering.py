"""Numbering rows in a global order without moving them to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_dir

# monotonically_increasing_id() keeps the partition index above bit 33.
_ROW_BITS = 33


def number_in_order(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Sort ``df`` globally and add its 1-based place in that order as ``name``.

    The sort is a range-partitioned shuffle.  Each sorted partition records
    its index and per-partition row numbers; the data is checkpointed so both
    uses read the same rows; partition sizes (one row per partition) give the
    starting offset of each partition, which a broadcast join attaches.  No
    step holds more than one partition of rows.
    """
    work_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    local = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, F.coalesce(F.col("_offset"), F.lit(0)) + local + 1)
    # The broadcast join streams the sorted partitions in order, so the rows
    # come out already in position order.
    return numbered.drop("_part", "_row", "_offset")


def number_top(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based place.

    A sort followed by a limit is planned as a per-partition top-n and one
    merge of at most ``n`` rows per partition; the numbering window then sees
    only the ``n`` rows kept.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def number_top_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                         name: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group in ``order``, with their place.

    A ``row_number() <= n`` filter is planned as a group limit before the
    shuffle, so every map task sends at most ``n`` rows per group and a group
    holding a third of all rows cannot overload one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= n)
