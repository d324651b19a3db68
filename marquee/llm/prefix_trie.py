"""The trie of conversations that start with the same turns, built by halving its depth.

Sequences are cut at half their depth.  What lies above the cut is one trie; what lies below is a
forest with a tree for each different beginning, which gets a name of its own.  Both halves are cut
again, all of one height in the same step, until single turns are left.  Totals go the other
way: those of each tree below a cut are grafted onto all nodes above it that lead there.  A
conversation of n turns therefore takes log2(n) steps, and no step gathers a conversation or a
node's members in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import WORD_PATTERN, save

#: Bits below the partition number in Spark's row ids.
_ROW_BITS = 33
#: Members that are joined to one text before a node's texts are hashed in order.
_MEMBERS = 1000


@dataclass
class PrefixTrie:
    """``nodes`` has a row for each distinct beginning, ``ends`` one for each conversation.

    A node is known by ``depth``, its number of turns, and ``conv_id``, the smallest conversation
    that starts with them.  ``ends`` tells at which node (``node_conv_id``, ``depth``) each
    ``conv_id`` ends.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame, *columns: str | Column) -> DataFrame:
    """``conv_id``, the given columns and ``nth``, the place of each turn in its conversation from 1.

    Turns follow by ``turn``, a null first, then by role and text; repeated rows are turns of
    their own.  The order is found by a range-partitioned sort, so that a long conversation may
    lie in many partitions.
    """
    order = ["conv_id", F.asc_nulls_first("turn"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    placed = save(turns.orderBy(*order).select("conv_id", *columns, F.monotonically_increasing_id().alias("row"))
                  .withColumn("part", F.shiftright("row", _ROW_BITS)), "placed-turns")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")) \
        .select("conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return placed.join(parts, ["conv_id", "part"]).withColumn("nth", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Two turns are the same if role and text are equal; null ones count as empty.  ``conversations``
    may name further ``conv_id``s, without turns.  Rows without a ``conv_id`` belong to no
    conversation.  Nothing at all gives an empty trie.  Other columns are not read.

    Nodes have ``conv_id``, ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (that
    start so), ``n_children``, and over the node and all below it ``n_leaves`` and
    ``saved_tokens``: the words that need no second pass when what conversations share is
    processed once.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    numbered = save(number_turns(turns.where("conv_id is not null"), _name(F.length(role).cast("string"), F.lit(" "), role, text).alias("name"),
                                 F.regexp_count(text, F.lit(WORD_PATTERN)).alias("words")), "numbered-turns")
    ids = numbered.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id is not null"))
    longest = numbered.agg(F.max("nth")).first()[0] or 0
    prefixes = _prefixes(numbered.select("conv_id", (F.col("nth") - 1).alias("at"), "name"), ids.distinct(), longest)

    named = prefixes.groupBy("depth", "name").agg(F.min("conv_id").alias("node_conv_id"), F.count("*").alias("n_convs"))
    named = save(named, "named-nodes")
    #: The node that each conversation passes at each depth.
    passed = save(prefixes.join(named, ["depth", "name"]).select("conv_id", "depth", "node_conv_id"), "passed-nodes")
    above = passed.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node_conv_id").alias("parent_conv_id"))
    last = numbered.select("conv_id", F.col("nth").alias("depth"), "words")
    nodes = named.select(F.col("node_conv_id").alias("conv_id"), "depth", "n_convs") \
        .join(above, ["conv_id", "depth"], "left").join(last, ["conv_id", "depth"], "left")
    nodes = save(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")) \
        .agg(F.count("*").alias("n_children"))
    nodes = save(nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children", "words"]), "nodes")
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    nodes = nodes.join(_totals(own, passed, longest), ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    ends = passed.groupBy("conv_id").agg(F.max_by("node_conv_id", "depth").alias("node_conv_id"), F.max("depth").alias("depth"))
    return PrefixTrie(nodes, ends)


def _name(*parts: Column) -> Column:
    """128 bits that stand for the parts, whose borders must be clear."""
    return F.unhex(F.md5(F.concat(*[p.cast("binary") for p in parts])))


def _prefixes(turns: DataFrame, ids: DataFrame, longest: int) -> DataFrame:
    """``conv_id``, ``depth`` and ``name`` of the first 0, 1, 2, ... turns of each conversation."""
    # Names of whole stretches of 1, 2, 4, ... turns, each from those of its halves.
    stretches, half = [], turns
    while 1 << len(stretches) <= longest:
        stretches.append(half)
        left, right = (F.max(F.when(F.col("at") % 2 == side, F.col("name"))) for side in (0, 1))
        half = save(half.groupBy("conv_id", F.expr("at div 2").alias("at")).agg(left.alias("left"), right.alias("right"))
                    .where("right is not null").select("conv_id", "at", _name(F.col("left"), F.col("right")).alias("name")),
                    "stretches")
    # ``name`` is what comes before a stretch: the tree of the forest that it belongs to.
    found = save(ids.select("conv_id", F.lit(0).cast("long").alias("at"), F.lit(b"").alias("name")), "prefixes")
    for half in reversed(stretches):
        upper = found.select("conv_id", (F.col("at") * 2).alias("at"), "name")
        cut = half.select("conv_id", "at", F.col("name").alias("passed"))
        lower = upper.join(cut, ["conv_id", "at"]).select("conv_id", (F.col("at") + 1).alias("at"),
                                                          _name(F.col("name"), F.col("passed")).alias("name"))
        found = save(upper.union(lower), "prefixes")
    return found.withColumnRenamed("at", "depth")


def _totals(own: DataFrame, passed: DataFrame, longest: int) -> DataFrame:
    """Sums of ``n_leaves`` and ``saved_tokens`` over each node and all below it."""
    totals, height = save(own, "totals"), 1
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    while height <= longest:
        # Tops of the trees below a cut hold the sums of these trees; all nodes up to the next cut get them.
        tops = totals.where(F.col("depth") % (2 * height) == height)
        grafts = tops.withColumn("depth", F.explode(F.sequence(F.col("depth") - height, F.col("depth") - 1))) \
            .join(passed, ["conv_id", "depth"]).select(F.col("node_conv_id").alias("conv_id"), "depth", "n_leaves", "saved_tokens")
        totals = save(totals.union(grafts).groupBy("conv_id", "depth").agg(*sums), "totals")
        height *= 2
    return totals


def end_digests(ends: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and ``ends_sha256`` of nodes at which conversations end.

    Hashed are their ids in ascending order, joined by commas.  Ids are sorted across all tasks and
    joined to longer texts, so that the task that hashes a node reads few rows, one after the other.
    """
    id_type = ends.schema["node_conv_id"].dataType.simpleString()
    placed = save(ends.orderBy("node_conv_id", "depth", "conv_id")
                  .withColumn("row", F.monotonically_increasing_id()), "placed-ends")
    texts = placed.groupBy("node_conv_id", "depth", F.expr(f"row div {_MEMBERS}").alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return texts.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "chunk") \
        .select("node_conv_id", "depth", "ids").mapInArrow(_hashed, f"conv_id {id_type}, depth long, ends_sha256 string")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(node: tuple, digest) -> pa.RecordBatch:
        return pa.record_batch({"conv_id": pa.array([node[0]], kind), "depth": pa.array([node[1]], pa.int64()),
                                "ends_sha256": [digest.hexdigest()]})

    last = digest = kind = None
    for batch in batches:
        kind = batch["node_conv_id"].type
        done = []
        for *node, ids in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
            if node == last:
                digest.update(b"," + ids.encode())
            else:
                if last:
                    done.append(row(last, digest))
                last, digest = node, sha256(ids.encode())
        yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else ()
    if last:
        yield row(last, digest)
