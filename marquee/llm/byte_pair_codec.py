"""Encode texts with a byte-level byte-pair tokenizer, and decode the ids.

Merging never reaches across the pieces that a text is split into, so each distinct piece is
merged once.  A piece keeps a segment tree over the ranks of its adjacent pairs.  Its root is the
leftmost pair of the lowest rank; merging that pair changes three leaves and what is above them,
until no pair can be merged.  The trees of many pieces lie in one array and advance together.

Texts are split many at a time: the kinds of their characters lie in one array, too, and pieces
begin where the kind changes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import release_memory
from marquee.llm.word_ids import WordIds, decode_ids

#: Kinds of characters: runs of one kind stay together.  All others are signs, of kind 0.
_KINDS = {1: regex.compile(r"\p{L}+"), 2: regex.compile(r"\p{N}+"), 3: regex.compile(r"\s+")}
_WHITE = 3
#: What stays with an apostrophe that begins a piece.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_NONE = np.iinfo(np.int64).max
#: Pieces whose ids a worker remembers, and tree positions that advance together.
_KNOWN_PIECES, _POSITIONS = 400_000, 1 << 19


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it is visible, else the next from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


@cache
def _kind_of() -> np.ndarray:
    """The kind of every character, by code point."""
    kinds = np.zeros(0x110000, np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):
        characters = "".join(map(chr, range(first, last)))
        for kind, runs in _KINDS.items():
            for run in runs.finditer(characters):
                kinds[first + run.start():first + run.end()] = kind
    return kinds


def piece_starts(text: str, parts: np.ndarray) -> np.ndarray:
    """Where the pieces of ``text`` begin.  It is split for itself from each place in ``parts`` to the next.

    Pieces are runs of letters, of numbers, of signs and of white space.  The last white space before
    another run leaves its own: a space joins that run, anything else is a piece.  English endings
    stay with their apostrophe, unless a space or sign comes before it.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds, n = _kind_of()[codes], len(codes)
    fresh = np.zeros(n + 1, bool)
    fresh[parts] = True
    begins = fresh.copy()
    begins[1:n] |= kinds[1:] != kinds[:-1]
    behind = np.flatnonzero(begins[1:n] & ~fresh[1:n] & (kinds[:-1] == _WHITE)) + 1
    begins[behind - 1] = True
    begins[behind] = codes[behind - 1] != ord(" ")
    quotes = np.flatnonzero((codes == ord("'")) & begins[:n])
    for ending in _ENDINGS:
        found = quotes[quotes + len(ending) < n]
        for nth, letter in enumerate(ending, 1):
            found = found[(codes[found + nth] == ord(letter)) & ~fresh[found + nth]]
        begins[found + 1] = False
        begins[found + len(ending) + 1] = True
    return np.flatnonzero(begins[:n])


class PairMerger:
    """Merges symbols by rank: ``pairs[r]`` is the pair of ids of rank ``r``, which becomes ``merged[r]``."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        keys = pairs[:, 0].astype(np.int64) << 32 | pairs[:, 1]
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.rank_of], merged

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Rank and place of pairs as one number, so that the least is the leftmost of the lowest rank."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of[at] * width + place, _NONE)

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids left of each piece, one after the other, and their numbers; pieces lie in a row."""
        starts = np.cumsum(sizes) - sizes
        counts, out = np.zeros(len(sizes), np.int64), symbols.astype(np.int64)
        if len(self.keys):
            width_of = 1 << np.ceil(np.log2(sizes + 2)).astype(np.int64)
            for width in np.unique(width_of).tolist():
                chosen = np.flatnonzero(width_of == width)
                step = max(1, _POSITIONS // width)
                for part in (chosen[i:i + step] for i in range(0, len(chosen), step)):
                    self._advance(out, starts[part], sizes[part], width)
        kept = out >= 0
        np.add.at(counts, np.repeat(np.arange(len(sizes)), sizes)[kept], 1)
        return out[kept], counts

    def _advance(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> None:
        """Merge pieces of up to ``width - 2`` symbols in place; symbols merged into others become -1."""
        n = len(starts)
        place = np.arange(width)
        inside = (place > 0) & (place <= sizes[:, None])
        source = (starts[:, None] + place - 1)[inside]
        ids = np.full(n * width, -1)
        ids[inside.ravel()] = symbols[source]
        before = np.tile(place - 1, n)
        after = np.tile(place + 1, n)
        tree = np.full((n, 2 * width), _NONE)
        pair = inside[:, :-1] & inside[:, 1:]
        row, left = np.nonzero(pair)
        at = row * width + left
        tree[row, width + left] = self._leaves(ids[at], ids[at + 1], left, width)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        tree = tree.ravel()
        rows = np.arange(n)
        while True:
            root = tree[rows * (2 * width) + 1]
            going = root != _NONE
            rows, root = rows[going], root[going]
            if not len(rows):
                break
            base, here = rows * width, root % width
            gone = after[base + here]
            nxt, prev = after[base + gone], before[base + here]
            ids[base + here] = new = self.merged[root // width]
            ids[base + gone] = -1
            after[base + here], before[base + nxt] = nxt, here
            # Borders hold -1, which no pair has.
            leaf = np.concatenate([self._leaves(np.concatenate([ids[base + prev], new]), np.concatenate([new, ids[base + nxt]]),
                                                np.concatenate([prev, here]), width), np.full(len(rows), _NONE)])
            root_at = np.tile(rows * (2 * width), 3)
            node = np.concatenate([prev, here, gone]) + width
            tree[root_at + node] = leaf
            while node[0] > 1:
                node >>= 1
                child = root_at + 2 * node
                tree[root_at + node] = np.minimum(tree[child], tree[child + 1])
        symbols[source] = ids[inside.ravel()]


class BytePairCodec:
    """Encoder and decoder of one tokenizer file in the JSON format of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merger = PairMerger(np.array([[vocabulary[a], vocabulary[b]] for a, b in merges], np.int64).reshape(-1, 2),
                                 np.array([vocabulary[a + b] for a, b in merges], np.int64))
        self.byte_ids = np.array([vocabulary[c] for c in letters])
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        contents = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.find_special = re.compile("|".join(map(re.escape, contents))).finditer if contents else lambda text: ()
        value = {c: b for b, c in enumerate(letters)}
        texts = {i: bytes(map(value.__getitem__, t)) for t, i in vocabulary.items()}
        texts |= {i: t for t, i in self.special.items()}
        #: The bytes of each id.
        self.texts = pa.array([texts.get(i, b"") for i in range(max(texts) + 1)], pa.large_binary())
        self.pieces = WordIds(self._merge, _KNOWN_PIECES)

    def encode(self, texts: list[str]) -> pa.Array:
        """A list of ids for each text.  An empty text has none."""
        whole, ends = "".join(texts), np.cumsum([0, *map(len, texts)])
        special = [(at + found.start(), at + found.end())
                   for at, text in zip(ends.tolist(), texts) for found in self.find_special(text)]
        starts = piece_starts(whole, np.r_[ends, np.array(special, np.int64).ravel()])
        if special:
            lo, hi = np.array(special).T
            starts = starts[np.searchsorted(lo, starts) == np.searchsorted(hi, starts, side="right")]
        data = whole.encode()
        heads = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        borders = np.r_[heads[starts], len(data)]
        buffers = [None, pa.py_buffer(borders), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
        return self.pieces.of_numbered(pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy(),
                                       np.searchsorted(starts, ends))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids."""
        return pa.array(decode_ids(ids, self.texts), pa.string())

    def _merge(self, pieces: list[bytes]) -> pa.Array:
        """The ids of each piece; a special token has its own."""
        special = [i for i, piece in enumerate(pieces) if piece in self.special]
        plain = [b"" if piece in self.special else piece for piece in pieces] if special else pieces
        symbols = self.byte_ids[np.frombuffer(b"".join(plain), np.uint8)]
        ids, counts = self.merger.merge(symbols, np.fromiter(map(len, plain), np.int64, len(plain)))
        if special:
            ids = np.insert(ids, (np.cumsum(counts) - counts)[special], [self.special[pieces[i]] for i in special])
            counts[special] = 1
        return pa.LargeListArray.from_arrays(np.r_[0, np.cumsum(counts)], pa.array(ids, pa.int32()))


@cache
def load_codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``token_ids``, ``n_tokens`` and ``decoded`` for each row of ``docs``.

    The ids are those of the ``tokenizers`` library without added start and end marks; special
    tokens inside a text become their ids.  ``decoded`` is read back from the ids.  Null and
    empty texts have no ids and decode to an empty text.  Rows are independent, repeated ones
    included, and other columns are not read.  The file is sent to the executors with the job.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    id_type = docs.schema[id_col].dataType.simpleString()
    name = tokenizer_file.rstrip("/").rsplit("/", 1)[-1]
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_encode(name), f"id {id_type}, token_ids array<int>, n_tokens int, decoded string")
            .withColumnRenamed("id", id_col))


def _encode(name: str, rows: int = 400) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(SparkFiles.get(name))
        try:
            for whole in batches:
                for batch in (whole.slice(at, rows) for at in range(0, whole.num_rows, rows)):
                    ids = codec.encode([t or "" for t in batch["text"].to_pylist()])
                    yield pa.record_batch({"id": batch["id"], "token_ids": ids.cast(pa.list_(pa.int32())),
                                           "n_tokens": pc.list_value_length(ids).cast(pa.int32()), "decoded": codec.decode(ids)})
        finally:
            codec.pieces.forget()
            release_memory()

    return run
