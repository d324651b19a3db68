"""Near-duplicate embeddings from tile products of quantised vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import save
from marquee.llm.components import connected_components
from marquee.llm.vectors import tiles, unpack, usable_vectors

#: Rows multiplied at once.
_STRIP = 512


def embedding_components(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                         threshold: float = 0.9) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for each id.

    Two vectors link when their cosine is at least ``threshold``.  ``n_links`` counts the others
    linked directly, ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    that one.  Vectors that are null or zero, or hold null or non-finite values, link with
    nothing.  Repeated ids give one row (see ``usable_vectors``); a null id stays alone.

    Every pair of tiles is multiplied in 8-bit steps.  Each vector knows the length of its
    rounding error, which bounds how far a product can be off; only pairs whose bound holds the
    threshold are computed again from the original values.  A task returns counts and one link
    per vector, so large groups of copies are never spelled out as pairs.
    """
    packed = tiles(usable_vectors(df, id_col, vector_col))
    others = F.explode(F.sequence("tile", F.lit(max(packed.count() - 1, 0))))
    pairs = packed.select("tile", others.alias("other")).repartition("tile", "other")
    right = packed.toDF("other", "other_ids", "other_vectors")
    found = save(pairs.join(packed, "tile").join(right, "other").mapInArrow(
        _links(threshold), "id long, links long, hub long"), "vector-links")
    degrees = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select("id", "hub")).withColumnRenamed("node", "id")
    component = F.coalesce("component", "id")
    return (df.select(F.col(id_col).cast("long").alias("id")).distinct()
            .join(degrees, "id", "left").join(groups, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")))


def _quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, their 8-bit steps, the size of a step, and the lengths of steps and of errors."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    step = np.abs(unit).max(axis=1) / 127
    steps = np.rint(unit / step[:, None]).astype(np.int8)
    near = steps * step[:, None]
    return unit, steps, step, np.linalg.norm(near, axis=1), np.linalg.norm(unit - near, axis=1)


def _linked(a: tuple, b: tuple, threshold: float) -> np.ndarray:
    """Which pairs of two quantised blocks reach the threshold."""
    (unit_a, steps_a, step_a, len_a, off_a), (unit_b, steps_b, step_b, len_b, off_b) = a, b
    # Products of 8-bit steps are whole numbers that single precision holds exactly.
    about = (steps_a.astype(np.float32) @ steps_b.astype(np.float32).T) * step_a[:, None].astype(np.float32) \
        * step_b.astype(np.float32)
    slack = float(off_a.max() * len_b.max() + off_b.max() * len_a.max() + off_a.max() * off_b.max()) + 1e-5
    linked = np.zeros(about.shape, bool)
    i, j = np.nonzero(about >= threshold - slack)
    own = off_a[i] * len_b[j] + off_b[j] * len_a[i] + off_a[i] * off_b[j] + 1e-5
    sure = about[i, j] - own >= threshold
    linked[i[sure], j[sure]] = True
    i, j = i[~sure], j[~sure]
    for at in range(0, len(i), 1 << 16):
        x, y = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
        linked[x, y] = (unit_a[x] * unit_b[y]).sum(axis=1) >= threshold
    return linked


def _links(threshold: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors = unpack(row["ids"], row["vectors"])
                own = row["tile"] == row["other"]
                other_ids, others = (ids, vectors) if own else unpack(row["other_ids"], row["other_vectors"])
                if vectors.shape[1] == others.shape[1]:
                    yield from _tile_links(ids, _quantise(vectors), other_ids, _quantise(others), own, threshold)

    return run


def _tile_links(ids: np.ndarray, a: tuple, other_ids: np.ndarray, b: tuple, own: bool,
                threshold: float) -> Iterator[pa.RecordBatch]:
    """Links between two tiles: per strip, how many each vector has and the smallest id of its group."""
    for at in range(0, len(ids), _STRIP):
        mine = ids[at:at + _STRIP]
        linked = _linked(tuple(x[at:at + _STRIP] for x in a), b, threshold)
        if own:
            linked[np.arange(len(mine)), at + np.arange(len(mine))] = False
        i, j = np.nonzero(linked)
        if len(i):
            hub, other_hub = mine.copy(), other_ids.copy()
            while True:
                before = hub.copy(), other_hub.copy()
                np.minimum.at(hub, i, other_hub[j])
                np.minimum.at(other_hub, j, hub[i])
                if (hub == before[0]).all() and (other_hub == before[1]).all():
                    break
            yield _rows(mine, linked.sum(axis=1), hub)
            yield _rows(other_ids, np.zeros(len(other_ids), int) if own else linked.sum(axis=0), other_hub,
                        linked.any(axis=0))


def _rows(ids: np.ndarray, links: np.ndarray, hub: np.ndarray, keep: np.ndarray | None = None) -> pa.RecordBatch:
    keep = links > 0 if keep is None else keep
    return pa.record_batch({"id": ids[keep], "links": links[keep].astype(np.int64), "hub": hub[keep]})
