"""Find every window of ``n`` symbols that also starts somewhere else in a collection.

Symbols are words or bytes.  Comparing all windows of a large collection would shuffle each
text many times over, so the search narrows in steps, none of which can miss a repeat:

1. Texts that are equal as a whole are repeats as a whole; one of each kind is searched further.
2. Each window names an *anchor*: the phrase of ``k`` symbols in it with the smallest hash.
   Equal windows name equal anchors, so only windows whose anchor recurs can be repeats.
3. Suffixes that start at recurring anchors are grouped by that prefix.  A group sorts its
   suffixes, and the common prefix lengths of neighbours (the internal nodes of the group's
   suffix tree) tell which windows are equal.  The text before the anchor is compared alike.
4. Groups that are too large are split by longer prefixes, as often as it takes.  An anchor's
   windows are halved by how far they reach back, and what all windows of a half have in
   common becomes their prefix.  Suffixes that have become equal count as one from then on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import save

U = np.uint64
_BASE, _BASE2 = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
#: Windows of a long text handled at once.
_CHUNK = 1 << 20
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
#: Beyond the end of any text.
_END = 1 << 48
_power_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1, modulo 2^64."""
    have = _power_tables.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1024) * 5 // 4, base, U)
        steps[0] = 1
        have = _power_tables[base] = np.multiply.accumulate(steps)
    return have[:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(33))) * U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> U(33))) * U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U(33))


def _rolling(codes: np.ndarray, k: int, base: int = _BASE) -> np.ndarray:
    """A hash of every ``k`` symbols in a row."""
    sums = np.zeros(len(codes) + 1, U)
    np.cumsum(codes * _powers(base, len(codes)), out=sums[1:])
    inverse = pow(base, -1, 1 << 64)
    return _mix((sums[k:] - sums[:-k]) * _powers(inverse, len(codes) - k + 1))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``text`` starts and ends, in bytes."""
    raw = np.frombuffer(text, np.uint8)
    solid = np.zeros(len(text) + 2, bool)
    solid[1:-1] = (raw != 32) & (raw - np.uint8(9) > 4)
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return edges[::2], edges[1::2]


def _eight_bytes(words: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
    """A hash of the eight bytes from each place of a text, given as 64-bit words; of fewer where fewer are ``left``."""
    skip, word = ((at & 7) << 3).astype(U), at >> 3
    # Shifted left in two steps, since a shift by all 64 bits has no defined result.
    value = (words[word] >> skip) | (words[word + 1] << (U(56) - skip) << U(8))
    return _mix(value << (np.maximum(8 - left, 0) << 3).astype(U))


def word_codes(text: bytes) -> np.ndarray:
    """A hash of each word of ``text``."""
    starts, ends = word_bounds(text)
    if not len(starts):
        return np.zeros(0, U)
    words = np.frombuffer(text + bytes(16 - len(text) % 8), "<u8")
    size = ends - starts
    codes = _eight_bytes(words, starts, size) + size.astype(U) * U(_BASE)
    more = np.flatnonzero(size > 8)
    if len(more):
        parts = (size[more] - 1) >> 3
        first = np.cumsum(parts) - parts
        place = np.arange(1, first[-1] + parts[-1] + 1) - np.repeat(first, parts)
        at = np.repeat(starts[more], parts) + 8 * place
        value = _eight_bytes(words, at, np.repeat(ends[more], parts) - at) * _powers(_BASE2, int(parts.max()) + 1)[place]
        codes[more] += np.add.reduceat(value, first)
    return codes


@dataclass(frozen=True)
class Windows:
    """What is compared: ``size`` words or bytes, found by anchors of ``anchor`` symbols."""

    size: int
    anchor: int
    words: bool

    def codes(self, text: bytes) -> np.ndarray:
        return word_codes(text) if self.words else _BYTE[np.frombuffer(text, np.uint8)]

    def cut(self, text: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The texts of symbols ``starts[i]`` up to ``ends[i]``."""
        if self.words:
            first, last = word_bounds(text)
            starts, ends = first[starts], last[ends - 1]
        return [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]

    def runs(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of windows that name the same anchor: its hash, first start, starts, anchor position."""
        width = self.size - self.anchor + 1
        for at in range(0, len(codes) - self.size + 1, _CHUNK):
            grams = _rolling(codes[at:at + _CHUNK + self.size - 1], self.anchor)
            # The low bits hold the position, so the minimum also says where, leftmost first.
            least = (grams & ~U(0x3FFFFF)) | np.arange(len(grams), dtype=U)
            span = 1
            while span * 2 <= width:
                least = np.minimum(least[:-span], least[span:])
                span *= 2
            if span < width:
                least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
            place = (least & U(0x3FFFFF)).astype(np.int64)
            first = np.flatnonzero(np.diff(place, prepend=-1))
            yield (grams[place[first]].view(np.int64), first + at,
                   np.diff(first, append=len(place)), place[first] + at)


def keyed(docs: DataFrame, id_col: str, text_col: str, carry_col: str | None = None) -> DataFrame:
    """``(key, id, text)``: rows equal in id and text share a key and count as one document.

    ``carried`` has the values of ``carry_col``, if one is named.
    """
    more = [F.col(carry_col).alias("carried")] if carry_col else []
    return docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"), *more)


def repeated_spans(texts: DataFrame, windows: Windows, later_only: bool = False,
                   group_rows: int = 4000) -> DataFrame:
    """``(key, spans)``: the runs of symbols covered by repeated windows of ``keyed`` texts.

    ``later_only`` leaves out the first copy of each window, by id and then by place.
    ``group_rows`` is the most suffixes that one group holds.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    anchors = save(texts.select("key", "text").mapInArrow(
        _per_batch(_anchors, windows), "key long, anchor long, n long"), "anchors")
    equal = _equal_texts(texts)
    searched = anchors.join(equal.where("not is_first"), "key", "left_anti")
    recurring = save(searched.groupBy("anchor").agg(F.sum("n").alias("total")).where("total > 1"), "recurring-anchors")
    known = (searched.join(recurring, "anchor").groupBy("key")
             .agg(F.collect_list(F.expr(f"if(total <= {group_rows}, anchor, null)")).alias("rare"),
                  F.collect_list(F.expr(f"if(total > {group_rows}, anchor, null)")).alias("frequent")))
    located = texts.join(save(known, "known-anchors"), "key")
    columns = f"anchor long, id {id_type}, key long, start long, starts int, before int, part binary"
    rare = located.where("size(rare) > 0").mapInArrow(_per_batch(_suffixes("rare"), windows), columns)
    frequent = located.where("size(frequent) > 0").mapInArrow(
        _per_batch(_gathered(later_only), windows), f"{columns}, spans array<struct<lo:long,hi:long>>")
    repeated, distinct = _split_groups(frequent, columns, windows, later_only, group_rows)
    groups = rare.union(distinct).repartition("anchor").sortWithinPartitions("anchor")
    found = groups.mapInArrow(_per_group(windows, later_only), "key long, lo long, hi long")
    # Only texts that are long enough for a window have anchors.
    whole = equal.where("not is_first" if later_only else "true").join(anchors, "key", "left_semi") \
        .select("key", F.lit(0).cast("long").alias("lo"), F.lit(_END).alias("hi"))
    return found.union(repeated).union(whole).groupBy("key").agg(F.collect_list(F.struct("lo", "hi")).alias("spans"))


def _equal_texts(texts: DataFrame) -> DataFrame:
    """``key`` of every text that others equal, and ``is_first`` for the first of them by id."""
    named = save(texts.select("id", "key", F.unhex(F.md5("text")).alias("name")), "text-names")
    place = F.struct("id", "key")
    first = named.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
    return save(named.join(first, "name").select("key", (place == F.col("first")).alias("is_first")).distinct(), "equal-texts")


def _split_groups(suffixes: DataFrame, columns: str, windows: Windows, later_only: bool,
                  group_rows: int) -> tuple[DataFrame, DataFrame]:
    """``(key, lo, hi)`` of suffixes that are equal as a whole, and the others in groups that fit.

    ``far`` is how many symbols at most a group's windows start before their anchor, ``near`` how
    many at least.  They meet after log2(``size``) steps, when what is left of a group is equal.
    """
    place, same = F.struct("id", "key", "start"), ["anchor", "before", "starts", "part"]
    suffixes = save(suffixes, "gathered-suffixes")
    repeated, fitting, plain = [suffixes.where("size(spans) > 0").select("key", F.inline("spans"))], [], suffixes.columns[:-1]
    # Rows equal in id and text are one document.
    suffixes = suffixes.select(*plain).dropDuplicates(["key", "start", "anchor"]).withColumns({"near": F.lit(0), "far": F.lit(windows.size - windows.anchor)})
    while True:
        suffixes = save(suffixes, "frequent-suffixes")
        if suffixes.isEmpty():
            break
        equal = suffixes.groupBy(*same).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
        marked = save(suffixes.join(equal.drop("last"), same, "left").withColumn("is_first", place == F.col("first")), "equal-suffixes")
        repeated.append(marked.where("not is_first" if later_only else "is_first is not null").select(
            "key", F.col("start").alias("lo"), (F.col("start") + F.col("starts") - 1 + windows.size).alias("hi")))
        distinct = marked.where("is_first is null or is_first").drop("first", "is_first")
        large = save(distinct.where("near < far").groupBy("anchor").count().where(f"count > {group_rows}").select("anchor"), "large-groups")
        fitting.append(distinct.join(large, "anchor", "left_anti").select(*plain))
        suffixes = distinct.join(large, "anchor", "left_semi").select(*suffixes.columns).mapInArrow(
            _halves(windows), f"{columns}, near int, far int")
    return reduce(DataFrame.union, repeated), reduce(DataFrame.union, fitting, suffixes.select(*plain))


def _halves(windows: Windows) -> Callable:
    """Split suffixes by how far their windows start before the anchor, and name what all of a half hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[dict] = []
            for row in batch.to_pylist():
                codes, middle = windows.codes(row["part"]), (row["near"] + row["far"]) // 2
                nearest = row["before"] - row["starts"] + 1
                for near, far in ((row["near"], middle), (middle + 1, row["far"])):
                    low, high = max(near, nearest), min(far, row["before"])
                    if low <= high:
                        shared = codes[row["before"] - near:row["before"] + windows.size - far]
                        cut, starts = row["before"] - high, high - low + 1
                        part, = windows.cut(row["part"], np.array([cut]), np.array([cut + starts + windows.size - 1]))
                        name = _mix(_rolling(shared, len(shared)) + U(near * windows.size + far))
                        rows.append(row | {"anchor": int(name.view(np.int64)[0]), "start": row["start"] + cut, "starts": starts,
                                           "before": high, "part": part, "near": near, "far": far})
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return run


def merge_spans(spans: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted, disjoint starts and ends of overlapping or touching spans."""
    if not spans:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lo = np.array([s["lo"] for s in spans])
    hi = np.array([s["hi"] for s in spans])
    order = np.argsort(lo, kind="stable")
    lo, reach = lo[order], np.maximum.accumulate(hi[order])
    new = np.flatnonzero(np.r_[True, lo[1:] > reach[:-1]])
    return lo[new], reach[np.r_[new[1:] - 1, len(lo) - 1]]


def _per_batch(work: Callable, windows: Windows) -> Callable:
    """Apply ``work`` to the texts of each Arrow batch that are long enough for a window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch["text"][row].as_buffer().to_pybytes()
                codes = windows.codes(text)
                if len(codes) >= windows.size:
                    yield from work(windows, batch, row, text, codes)

    return lambda batches: _joined(run(batches))


def _joined(batches: Iterator[pa.RecordBatch], rows: int = 50_000, size: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Join small batches, so that Spark gets few large ones."""
    held: list[pa.RecordBatch] = []
    n = bytes_held = 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        bytes_held += batch.nbytes
        if n >= rows or bytes_held >= size:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, n, bytes_held = [], 0, 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _same(value: pa.Scalar, n: int) -> pa.Array:
    return pa.repeat(value, n)


def _anchors(windows: Windows, batch: pa.RecordBatch, row: int, text: bytes, codes: np.ndarray):
    anchors, n = np.unique(np.concatenate([run[0] for run in windows.runs(codes)]), return_counts=True)
    yield pa.record_batch({"key": _same(batch["key"][row], len(n)), "anchor": anchors, "n": n})


def _suffixes(kind: str) -> Callable:
    """The suffixes at those anchors that column ``kind`` lists, each with all windows that name it."""
    def run(windows: Windows, batch: pa.RecordBatch, row: int, text: bytes, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        known = batch[kind][row].values.to_numpy()
        for anchor, first, starts, place in windows.runs(codes):
            keep = np.isin(anchor, known)
            anchor, first, starts, place = anchor[keep], first[keep], starts[keep], place[keep]
            if len(anchor):
                parts = windows.cut(text, first, first + starts + windows.size - 1)
                if windows.words and kind == "frequent":
                    # White space is no part of a sequence, and these parts are compared as a whole.
                    parts = [b" ".join(part.split()) for part in parts]
                yield pa.record_batch({
                    "anchor": anchor, "id": _same(batch["id"][row], len(anchor)),
                    "key": _same(batch["key"][row], len(anchor)), "start": first,
                    "starts": starts.astype(np.int32), "before": (place - first).astype(np.int32),
                    "part": pa.array(parts, pa.binary())})

    return run


def _gathered(later_only: bool) -> Callable:
    """One suffix for all equal ones of a text, and the ``spans`` that these cover as repeats of each
    other: a text that repeats a line thousands of times has few rows."""
    suffixes = _suffixes("frequent")

    def run(windows: Windows, *text) -> Iterator[pa.RecordBatch]:
        for found in suffixes(windows, *text):
            equal: dict[tuple, list[int]] = {}
            for i, suffix in enumerate(zip(*(found[c].to_pylist() for c in ("anchor", "before", "starts", "part")))):
                equal.setdefault(suffix, []).append(i)
            lo = found["start"].to_numpy()
            hi = lo + found["starts"].to_numpy() - 1 + windows.size
            spans = []
            for rows in equal.values():
                covering = rows[1:] if later_only or len(rows) == 1 else rows
                ends = merge_spans([{"lo": lo[i], "hi": hi[i]} for i in covering])
                spans.append([{"lo": a, "hi": b} for a, b in zip(*(e.tolist() for e in ends))])
            first = pa.array([rows[0] for rows in equal.values()])
            kind = pa.list_(pa.struct([("lo", pa.int64()), ("hi", pa.int64())]))
            yield pa.record_batch([*(c.take(first) for c in found.columns), pa.array(spans, kind)], names=[*found.schema.names, "spans"])

    return run


def _per_group(windows: Windows, later_only: bool, rows: int = 8192) -> Callable:
    """Search whole groups of sorted suffixes, many small groups at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = pa.Table.from_batches([batch.slice(at, rows)])
                held = part if held is None else pa.concat_tables([held, part])
                anchor = held["anchor"].to_numpy()
                last = int(np.flatnonzero(anchor != anchor[-1])[-1]) + 1 if anchor[0] != anchor[-1] else 0
                if last >= rows // 2:
                    yield _repeats(held.slice(0, last), windows, later_only)
                    held = held.slice(last)
        if held is not None and held.num_rows:
            yield _repeats(held, windows, later_only)

    return run


def _repeats(suffixes: pa.Table, windows: Windows, later_only: bool) -> pa.RecordBatch:
    """The runs of repeated windows around each suffix of some whole groups."""
    suffixes = suffixes.sort_by([("id", "ascending"), ("key", "ascending"), ("start", "ascending")],
                                null_placement="at_start")
    key, start = suffixes["key"].to_numpy(), suffixes["start"].to_numpy()
    once = np.r_[True, (key[1:] != key[:-1]) | (start[1:] != start[:-1])]
    suffixes = suffixes.filter(pa.array(once))
    key, start = key[once], start[once]
    starts, before = suffixes["starts"].to_numpy(), suffixes["before"].to_numpy()
    parts, size, n = suffixes["part"].to_pylist(), windows.size, len(key)
    symbols = word_codes(b" ".join(parts)) if windows.words else np.frombuffer(b"".join(parts), np.uint8)
    length = starts.astype(np.int64) + size - 1
    base = np.cumsum(length) - length
    after = _nodes(symbols, base + before, base + length, size, 1)
    left = _nodes(symbols, base + before - 1, base - 1, size - windows.anchor, -1)
    hit = np.zeros((n, size - windows.anchor + 3), bool)
    for back in range(size - windows.anchor + 1):
        # The windows that start ``back`` symbols before their anchor; rows are in order of place.
        rows = np.flatnonzero((back <= before) & (back > before - starts))
        if len(rows) > 1:
            node = after(size - back)[rows] * n + left(back)[rows]
            order = np.argsort(node, kind="stable")
            same = node[order][1:] == node[order][:-1]
            hit[rows[order[1:][same]], back + 1] = True
            if not later_only:
                hit[rows[order[:-1][same]], back + 1] = True
    edge = np.diff(hit.astype(np.int8), axis=1)
    row, near = np.nonzero(edge == 1)
    far = np.nonzero(edge == -1)[1]
    place = (start + before)[row]
    return pa.record_batch({"key": key[row], "lo": place - far + 1, "hi": place - near + size})


def _nodes(symbols: np.ndarray, first: np.ndarray, end: np.ndarray, width: int, step: int) -> Callable:
    """Sort the strings read from ``first`` in direction ``step``; a function of depth then tells
    below which node of their tree at that depth each string hangs."""
    if width == 0:
        return lambda depth: np.zeros(len(first), np.int64)
    place = first[:, None] + step * np.arange(width)
    inside = place < end[:, None] if step > 0 else place > end[:, None]
    table = np.where(inside, symbols[np.clip(place, 0, len(symbols) - 1)], symbols.dtype.type(0))
    order = np.argsort(np.ascontiguousarray(table).view(f"S{width * table.itemsize}")[:, 0], kind="stable")
    differs = table[order[1:]] != table[order[:-1]]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), width)

    def at(depth: int) -> np.ndarray:
        node = np.zeros(len(first), np.int64)
        node[order[1:]] = np.cumsum(common < depth)
        return node

    return at
