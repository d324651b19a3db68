"""Tables of embeddings as numbered tiles: blocks of rows that one task can compare at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import save


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` as doubles, one row per id.

    Left out are null ids and vectors that are null, empty or zero, or hold null or non-finite
    values.  Of an id's several vectors the smallest counts.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    return (df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def tiles(vectors: DataFrame, rows: int = 4096) -> DataFrame:
    """``(tile, ids, vectors)``: rows in their present order, ``rows`` of equal length to a tile, numbered from 0."""
    packed = save(vectors.select("id", "vector").mapInArrow(_pack(rows), "ids binary, vectors binary")
                  .withColumn("at", F.monotonically_increasing_id()), "tiles")
    numbers = packed.select("at", (F.row_number().over(Window.orderBy("at")) - 1).alias("tile"))
    return save(packed.join(numbers, "at").select("tile", "ids", "vectors"), "numbered-tiles")


def unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(vectors, np.float64).reshape(len(numbers), -1)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pack(rows: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, pa.Table] = {}
        for batch in batches:
            size = batch["vector"].value_lengths()
            for n in size.unique().to_pylist():
                table = pa.Table.from_batches([batch.filter(pc.equal(size, n))])
                table = pa.concat_tables([held[n], table]) if n in held else table
                while table.num_rows >= rows:
                    yield packed(table.slice(0, rows))
                    table = table.slice(rows)
                held[n] = table
        yield from (packed(table) for table in held.values() if table.num_rows)

    def packed(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        return pa.record_batch({"ids": pa.array([table["id"].to_numpy().tobytes()], pa.binary()),
                                "vectors": pa.array([matrix(table["vector"].combine_chunks()).tobytes()], pa.binary())})

    return run
