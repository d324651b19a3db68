"""Remove word sequences that occur more than once, found in prefix-partitioned suffix trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.repeats import Windows, keyed, merge_spans, repeated_spans, word_bounds


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          size: int = 35, prefix: int = 8) -> DataFrame:
    """Drop every word covered by a ``size``-word sequence that also starts anywhere else.

    Suffixes of the texts are split by prefix into groups that fit in memory: ``prefix`` words,
    or a longer prefix where those are too frequent.  Each group's suffix tree shows the
    repeats as internal nodes at least ``size`` words deep.  All copies go, the first included.

    Returns ``id_col``, ``kept`` (the words left, joined by one space), ``n_words`` and
    ``n_removed``, a row for each input row.  Null and empty texts have no words.  Rows equal
    in id and text count as one document.  Other columns are not read.
    """
    texts = keyed(docs, id_col, text_col)
    spans = repeated_spans(texts, Windows(size, prefix, words=True))
    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.join(spans, "key", "left").select("id", "text", "spans")
            .mapInArrow(_keep_words, f"id {id_type}, kept string, n_words long, n_removed long")
            .withColumnRenamed("id", id_col))


def _keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts = [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            words = text.split()
            lo, hi = merge_spans(spans)
            left = [w for a, b in zip(np.r_[0, hi].tolist(), np.r_[lo, len(words)].tolist())
                    for w in words[a:b]]
            kept.append(b" ".join(left).decode())
            counts.append((len(words), len(words) - len(left)))
        n = np.array(counts, np.int64).reshape(-1, 2)
        yield pa.record_batch({"id": batch["id"], "kept": pa.array(kept, pa.string()),
                               "n_words": n[:, 0], "n_removed": n[:, 1]})
