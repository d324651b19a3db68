"""What can be read back from formatted conversations, as counts and digests."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.chat import read_turns, unescape


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)`` of
    ``format_conversations`` output, taken from the formatted text and its mask alone."""
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "mask").mapInArrow(
        _digest, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, "
                 "loss_sha256 string, formatted_chars long")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, mask in zip(batch["formatted"].to_pylist(), batch["mask"].to_pylist()):
            turns = read_turns(text)
            learned = "".join(unescape(text[m["start"]:m["start"] + m["length"]]) for m in mask)
            out.append((len(turns), sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(),
                        len(learned), sha256(learned.encode()).hexdigest(), len(text)))
        columns = list(zip(*out)) or [[]] * 5
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.record_batch([batch["conv_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                              ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
