"""Format reply trees as chat conversations, one for each chosen path from root to leaf.

A formatted turn is ``<turn>role<text>words</turn>`` and a line end.  Where a role or text
itself holds one of these marks, a backslash goes behind its ``<``, and one more where it has
some already, so every mark in the output is real and the texts can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import save

_MARK = re.compile(r"<(\\*)(turn|text|/turn)>")
_ESCAPED = re.compile(r"<\\(\\*)(turn|text|/turn)>")
_TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)


def escape(text: str | None) -> str:
    return _MARK.sub(r"<\\\1\2>", text or "")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2>", text)


def format_turns(turns: list[dict], learn: str = "assistant") -> tuple[str, list[dict]]:
    """The conversation and the spans, in characters, of the texts by role ``learn``."""
    out, mask, at = [], [], 0
    for turn in turns:
        head, text = f"<turn>{escape(turn['role'])}<text>", escape(turn["text"])
        if turn["role"] == learn:
            mask.append({"start": at + len(head), "length": len(text)})
        out.append(f"{head}{text}</turn>\n")
        at += len(out[-1])
    return "".join(out), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """Linear conversations ``(conv_id, turn, role, text)`` as replies to the turn before.

    Turns with equal numbers follow by role and text; repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    nth = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("nth"))
    return nth.select("conv_id", F.struct("conv_id", "nth").alias("message"),
                      F.when(F.col("nth") > 1, F.struct("conv_id", (F.col("nth") - 1).alias("nth"))).alias("parent"),
                      "role", "text", F.lit(0.0).alias("score"))


def format_conversations(replies: DataFrame, branches: int = 1) -> DataFrame:
    """``(conv_id, branch, formatted, mask)``: the ``branches`` best paths of each reply tree.

    ``replies`` has ``conv_id``, ``message`` (unique), ``parent`` (null for a root), ``role``,
    ``text`` and ``score``.  A path runs from a root to a message without replies; those with
    the highest mean score come first, ties to the smaller last message.  ``mask`` gives the
    character spans of the assistant's texts.  Null roles and texts are empty, null scores zero.
    A message whose parent is missing is a root.  Messages that reply to each other in a circle
    have no path.  Other columns are not read.
    """
    replies = save(replies.select("conv_id", "message", "parent", "role", "text", "score"), "replies")
    score = F.avg(F.coalesce("score", F.lit(0.0)))
    best = Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf")
    members = _paths(replies).join(replies.select("message", "conv_id", "role", "text", "score"), "message")
    paths = (members.groupBy("conv_id", "leaf")
             .agg(score.alias("score"), F.array_sort(F.collect_list(F.struct(
                 (-F.col("above")).alias("at"), "role", "text"))).alias("turns"))
             .withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches))
    id_type = replies.schema["conv_id"].dataType.simpleString()
    return paths.select("conv_id", "branch", "turns").mapInArrow(
        _format, f"conv_id {id_type}, branch int, formatted string, mask array<struct<start:long,length:long>>")


def _paths(replies: DataFrame) -> DataFrame:
    """``(leaf, message, above)``: each leaf with every message on its way up to the root.

    Each self-join doubles the length of the steps, so a path of n messages takes log2(n) joins.
    """
    steps = replies.select("message", "parent").where("parent is not null") \
        .join(replies.select(F.col("message").alias("parent")), "parent", "left_semi").select("message", "parent")
    paths = replies.select(F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("above")) \
        .join(steps.select(F.col("parent").alias("message")), "message", "left_anti").select("leaf", "message", "above")
    length, longest = 1, replies.count()
    steps, paths = save(steps, "steps"), save(paths, "paths")
    while length <= longest and not steps.isEmpty():
        up = paths.join(steps, "message").select("leaf", F.col("parent").alias("message"),
                                                 (F.col("above") + length).alias("above"))
        paths = save(paths.union(up), "paths")
        steps = save(steps.join(steps.toDF("parent", "further"), "parent")
                     .select("message", F.col("further").alias("parent")), "steps")
        length *= 2
    return paths


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    mask_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    for batch in batches:
        done = [format_turns(t) for t in batch["turns"].to_pylist()]
        yield pa.record_batch({
            "conv_id": batch["conv_id"], "branch": batch["branch"],
            "formatted": pa.array([d[0] for d in done], pa.string()),
            "mask": pa.array([d[1] for d in done], mask_type)})
