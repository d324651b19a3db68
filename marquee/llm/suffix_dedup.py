"""Remove byte sequences that occurred earlier, found among sorted suffixes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marquee.llm.repeats import Windows, keyed, merge_spans, repeated_spans


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          size: int = 400, keep_first: bool = True,
                          whole_characters: bool = True, carry_col: str | None = None) -> DataFrame:
    """Drop every byte covered by a ``size``-byte string that also starts earlier.

    Where equal strings meet among sorted suffixes, all but the one with the smallest position
    have an earlier match.  These later copies go and the first, by id and then by place, stays;
    with ``keep_first=False`` the first copy goes too.  ``whole_characters`` leaves characters that
    are only partly covered, so that ``kept`` is valid UTF-8.

    Returns ``id_col``, ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` (separate
    runs removed), a row for each input row.  A null text counts as empty.  Rows equal in id and
    text count as one document: they are cut alike, and are no copies of each other.  A null id
    comes first.  ``carry_col`` names a further column to return as it is; others are not read.
    """
    texts = keyed(docs, id_col, text_col, carry_col)
    spans = repeated_spans(texts.select("key", "id", "text"), Windows(size, size // 4, words=False), later_only=keep_first)
    carried = ["id", *(["carried"] if carry_col else [])]
    schema = T.StructType([*(texts.schema[c] for c in carried), *T.StructType.fromDDL(
        "kept binary, n_bytes long, n_removed long, n_spans long").fields])
    cut = texts.join(spans, "key", "left").select(*carried, "text", "spans").mapInArrow(_keep_bytes(whole_characters, carried), schema)
    return cut.withColumnsRenamed({"id": id_col} | ({"carried": carry_col} if carry_col else {}))


def _keep_bytes(whole_characters: bool, carried: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                lo, hi = merge_spans(spans)
                if whole_characters and len(lo):
                    lo, hi = _inward(text, lo, hi)
                left = b"".join(text[a:b] for a, b in
                                zip(np.r_[0, hi].tolist(), np.r_[lo, len(text)].tolist()))
                kept.append(left)
                counts.append((len(text), len(text) - len(left), len(lo)))
            n = np.array(counts, np.int64).reshape(-1, 3)
            yield pa.record_batch({**{c: batch[c] for c in carried}, "kept": pa.array(kept, pa.binary()),
                                   "n_bytes": n[:, 0], "n_removed": n[:, 1], "n_spans": n[:, 2]})

    return run


def _inward(text: bytes, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Move both ends of each span to the nearest start of a character inside it."""
    heads = np.flatnonzero(np.r_[(np.frombuffer(text, np.uint8) & 0xC0) != 0x80, True])
    return heads[np.searchsorted(heads, lo)], heads[np.searchsorted(heads, hi, side="right") - 1]
