"""Nearest neighbours by inner product from shifted space-filling curves."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import save
from marquee.llm.vectors import matrix, tiles, unpack, usable_vectors

#: Dimensions that a curve runs through, and bits of each.
_AXES, _BITS = 6, 8


def nearest_neighbours(df: DataFrame, is_query: Column, k: int = 20, curves: int = 4, window: int = 200,
                       id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 0) -> DataFrame:
    """``(query_id, rank, id_col, score)``: the ``k`` other rows of largest inner product per query.

    Each curve is a Hilbert ordering of randomly projected and shifted vectors.  Spark range-
    partitions the rows by it, and a query meets the ``window`` rows on either side.  The curves'
    finds are merged and ranked on the original vectors.  An exact check follows: tiles of rows
    whose bounding ball could still hold a nearer row are searched as well, so nothing is missed
    even where vectors have no structure that a curve could follow.

    Ties go to the smaller id.  Vectors that are null or zero, or hold null or non-finite values,
    take no part, nor do rows of another dimension than the query.  Repeated ids count once.
    ``is_query`` is an expression over column ``id``.
    """
    vectors = save(usable_vectors(df, id_col, vector_col), "vectors")
    parts = max(1, vectors.count() // 20_000)
    ordered = [vectors.mapInArrow(_curve_keys(seed + c), "id long, vector array<double>, at long")
               .repartitionByRange(parts, "at", "id").sortWithinPartitions("at", "id") for c in range(curves)]
    asked = is_query.alias("asked")
    finds = [o.select("id", "vector", asked).mapInArrow(_windows(window, k), "query_id long, id long, score double")
             for o in ordered]
    near = finds[0]
    for more in finds[1:]:
        near = near.union(more)
    near = save(_best(near, k), "near")
    reach = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("reach"))
    blocks = tiles(ordered[0])
    queries = vectors.where(is_query).join(reach, "id", "left").select("id", "vector", "reach")
    packed = queries.repartition(max(1, parts // 4)).mapInArrow(_pack_queries, "ids binary, asked binary, reach binary")
    numbers = F.explode(F.sequence(F.lit(0), F.lit(max(blocks.count() - 1, 0))))
    checked = save(packed.withColumn("tile", numbers).join(blocks.withColumnRenamed("ids", "others"), "tile")
                   .mapInArrow(_nearer(k), "query_id long, id long, score double"), "checked")
    return _best(near.select("query_id", "id", "score").union(checked), k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of whole numbers below ``2**bits`` on a Hilbert curve."""
    x = cells.T.astype(np.int64).copy()
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in range(len(x)):
            high = (x[axis] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[axis]) & (q - 1))
            x[axis] ^= swap
            x[0] ^= np.where(high, q - 1, swap)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> b & 1)
    return key


def _curve_keys(seed: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch["vector"].value_lengths().to_numpy()
            keys = np.zeros(len(size), np.int64)
            for n in np.unique(size):
                own = np.flatnonzero(size == n)
                rows = matrix(batch["vector"].take(pa.array(own)))
                draw = np.random.default_rng([seed, int(n)])
                flat = rows / np.linalg.norm(rows, axis=1, keepdims=True) @ draw.normal(size=(n, _AXES))
                cells = np.clip((flat + draw.uniform(0, 1, _AXES) + 4) / 9 * (1 << _BITS), 0, (1 << _BITS) - 1)
                keys[own] = hilbert_keys(cells, _BITS)
            yield pa.record_batch({"id": batch["id"], "vector": batch["vector"], "at": keys})

    return run


def _ranked(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int, found: list) -> None:
    """Note each query's ``k`` best columns of ``scores`` and all that tie with the last."""
    last = max(scores.shape[1] - k, 0)
    floor = np.partition(scores, last, axis=1)[:, last] - 1e-12
    i, j = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
    found.append((query_ids[i], ids[j] if ids.ndim == 1 else ids[i, j], i, j))


def _windows(window: int, k: int) -> Callable:
    """Compare the queries in a partition with the rows around them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        size = table["vector"].combine_chunks().value_lengths()
        for n in size.unique().to_pylist():
            part = table.filter(pc.equal(size, n)).combine_chunks()
            ids, rows = part["id"].to_numpy(), matrix(part["vector"].combine_chunks())
            asked = np.flatnonzero(part["asked"].fill_null(False).to_numpy())
            for at in range(0, len(asked), 256):
                mine = asked[at:at + 256]
                near = mine[:, None] + np.r_[-window:0, 1:window + 1]
                inside = (near >= 0) & (near < len(ids))
                near = np.where(inside, near, 0)
                scores = np.where(inside, (rows[mine][:, None] * rows[near]).sum(axis=2), -np.inf)
                found: list = []
                _ranked(ids[mine], ids[near], scores, k, found)
                (query_ids, others, i, j), = found
                yield pa.record_batch({"query_id": query_ids, "id": others, "score": scores[i, j]})

    return run


def _pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = batch["vector"].value_lengths().to_numpy()
        for n in np.unique(size):
            own = np.flatnonzero(size == n)
            for at in range(0, len(own), 1024):
                part = batch.take(pa.array(own[at:at + 1024]))
                reach = part["reach"].fill_null(-np.inf).to_numpy()
                yield pa.record_batch({name: pa.array([x.tobytes()], pa.binary()) for name, x in (
                    ("ids", part["id"].to_numpy()), ("asked", matrix(part["vector"])), ("reach", reach))})


def _nearer(k: int) -> Callable:
    """Search a tile for rows at least as near as what each query has, unless its ball is too far."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, asked = unpack(row["ids"], row["asked"])
                ids, rows = unpack(row["others"], row["vectors"])
                reach = np.frombuffer(row["reach"], np.float64)
                if asked.shape[1] != rows.shape[1]:
                    continue
                centre = rows.mean(axis=0)
                radius = np.linalg.norm(rows - centre, axis=1).max()
                open_ = asked @ centre + np.linalg.norm(asked, axis=1) * radius >= reach - 1e-9
                query_ids, asked, reach = query_ids[open_], asked[open_], reach[open_]
                if len(query_ids):
                    scores = asked @ rows.T
                    scores[(scores < reach[:, None] - 1e-9) | (query_ids[:, None] == ids)] = -np.inf
                    found: list = []
                    _ranked(query_ids, ids, scores, k, found)
                    (mine, others, i, j), = found
                    # Summed row by row, so that equal vectors score exactly alike.
                    yield pa.record_batch({"query_id": mine, "id": others, "score": (asked[i] * rows[j]).sum(axis=1)})

    return run
