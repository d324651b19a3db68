"""Near-duplicate texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marquee.llm.common import save
from marquee.llm.components import connected_components

#: Bits of one fingerprint segment.
_SEGMENT = 16


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``component_id`` for each document.

    A fingerprint bit is set where over half of the text's word shingles have it set in their
    64-bit hash (ASCII letters in lower case, repeats counted).  A shorter text is one shingle;
    one without words, or null, has fingerprint zero.  Documents link when their fingerprints
    differ in at most ``max_bits`` bits (an even number), and ``component_id`` is the smallest
    id reachable by links, the document's own included.  Each input row gives one row.

    Only distinct fingerprints are compared.  Each enters the index under every code in small
    Hamming balls within its segments; fingerprints that meet under a code are matches, and
    their whole distance is verified.  A code holds few fingerprints however many copies a
    text has, and links run from each to the smallest id there, never between all pairs.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even: both sides of a match search half of it")
    id_type = docs.schema[id_col].dataType.simpleString()
    marked = save(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                  .mapInArrow(_fingerprints(shingle), f"id {id_type}, fingerprint long"), "fingerprints")
    kinds = save(marked.groupBy("fingerprint").agg(F.min("id").alias("node")), "distinct-fingerprints")
    # Spread first: a row becomes one for each code, and few files may hold all fingerprints.
    codes = kinds.repartition("fingerprint").select("node", "fingerprint", F.explode(F.array(
        *[F.col("fingerprint").bitwiseXOR(F.lit(flip)) for flip in _balls(max_bits // 2)])).alias("code"))
    slots = save(codes.groupBy("code").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
                 .where("hub != last").select("code", "hub"), "shared-codes")
    met = codes.join(slots, "code").where("node != hub")
    hubs = kinds.select(F.col("node").alias("hub"), F.col("fingerprint").alias("other"))
    links = (met.select("node", "fingerprint", "hub").distinct().join(hubs, "hub")
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits))
    groups = connected_components(links.select("node", "hub"))
    named = kinds.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return (marked.join(named, "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def _balls(radius: int) -> list[int]:
    """Masks that flip up to ``radius`` bits, segment by segment, as signed 64-bit numbers."""
    bits = [1 << (start + i) for start in range(0, 64, _SEGMENT) for i in range(_SEGMENT)]
    masks = [sum(chosen) for n in range(radius + 1) for chosen in combinations(bits, n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(p), 42) for p in parts), np.uint64)
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(shingle: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [_fingerprint(t.as_py(), shingle) for t in batch["text"]]
            yield pa.record_batch({"id": batch["id"], "fingerprint": pa.array(marks, pa.int64())})

    return run
