"""Encode texts to SentencePiece ids and back, sharing work between words that start alike.

Spaces become marks that stay with the word behind them, and no piece reaches across a mark, so
each distinct marked word is encoded once.  Words are taken in sorted order, which is a walk of
their trie, depth first: what is known about a prefix carries over to the next word.

The state of a prefix is the last piece of its best path.  A unigram model keeps the path with
the highest sum of scores.  A byte-pair model keeps the one path on which no merge across two
neighbouring pieces would come first, which is what merging step by step ends with.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from math import inf

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import release_memory
from marquee.llm.word_ids import WordIds, decode_ids

MARK = "▁"
_WORD = re.compile(r" +[^ \n]*|\n+|[^ \n]+")
#: Words whose ids a worker remembers before it starts afresh.
_KNOWN_WORDS = 250_000


class Codec:
    """Encoder and decoder of one model: ``pieces`` by id with scores, and the ids of single bytes."""

    def __init__(self, pieces: dict[str, int], scores: dict[str, float], byte_ids: list[int],
                 merges: bool, unknown: int = 0):
        self.pieces, self.scores, self.merges = pieces, scores, merges
        self.byte_ids, self.unknown = byte_ids, unknown
        #: A character outside the vocabulary costs 10 more than the least likely piece.
        self.unknown_score = min(scores.values(), default=0.0) - 10
        ends = {piece[-3:] for piece in pieces}
        lengths: dict[str, set[int]] = {end: {2} if end[-2:] in pieces else set() for end in ends}
        for piece in pieces:
            lengths[piece[-3:]].add(len(piece))
        #: Lengths of the pieces that end with up to three characters, longest first.
        self.lengths = {end: sorted(n - {1}, reverse=True) for end, n in lengths.items()}
        self.breaks_lines = not any("\n" in p for p in pieces)
        bytes_of = {i: p.replace(MARK, " ").encode() for p, i in pieces.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        #: The bytes of each id.
        self.texts = pa.array([bytes_of.get(i, b"") for i in range(max(bytes_of, default=0) + 1)], pa.large_binary())
        self.steps = lru_cache(1 << 17)(self._steps)
        self.fits = lru_cache(1 << 18)(self._fits)
        self.words = WordIds(self._walk, _KNOWN_WORDS)

    def encode(self, texts: list[str]) -> pa.Array:
        """A list of ids for each text.  An empty text has none."""
        return self.words.of_texts([self._words(t) for t in texts])

    def decode(self, ids: pa.Array) -> list[str]:
        """The text of each list of ids, without the space put before its first word."""
        return [text[1:] if text.startswith(" ") else text for text in decode_ids(ids, self.texts)]

    def _words(self, text: str) -> list[str]:
        if not text:
            return []
        text = " " + text.replace(MARK, " ")
        return _WORD.findall(text) if self.breaks_lines else re.findall(r" +[^ ]*", text)

    def _walk(self, words: list[str]) -> pa.Array:
        """Encode sorted words, keeping the forward states of the prefix shared with the one before."""
        before, last, total, ends, ids = "", [""], [0.0], [0], []
        extend = self._merge if self.merges else self._sum
        for word in words:
            marked = word.replace(" ", MARK)
            shared, most = 0, min(len(before), len(marked))
            while shared < most and before[shared] == marked[shared]:
                shared += 1
            del last[shared + 1:], total[shared + 1:]
            extend(marked, shared + 1, last, total)
            path, end = [], len(marked)
            while end:
                path.append(last[end])
                end -= len(path[-1])
            for piece in reversed(path):
                if piece in self.pieces:
                    ids.append(self.pieces[piece])
                else:
                    ids += self._spelled(piece)
            ends.append(len(ids))
            before = marked
        return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(ids, pa.int32()))

    def _sizes(self, end: str) -> list[int] | tuple[int, ...]:
        """Lengths of the pieces of two characters or more that may end with the last three of a prefix."""
        return self.lengths[end] if end in self.lengths else (2,) if end[1:] in self.pieces else ()

    def _merge(self, word: str, start: int, last: list[str], total: list[float]) -> None:
        """Find, for each end from ``start`` on, the piece that merging leaves there: the only one
        that fits the path before it."""
        pieces, fits = self.pieces, self.fits
        for end in range(start, len(word) + 1):
            for size in self._sizes(word[max(end - 3, 0):end]):
                if size <= end:
                    piece = word[end - size:end]
                    if piece in pieces and fits(last[end - size], piece):
                        last.append(piece)
                        break
            else:
                last.append(word[end - 1])

    def _sum(self, word: str, start: int, last: list[str], total: list[float]) -> None:
        """Find, for each end from ``start`` on, the last piece of the path with the highest sum of scores."""
        for end in range(start, len(word) + 1):
            best = word[end - 1]
            score = total[end - 1] + self.scores.get(best, self.unknown_score)
            for size in self._sizes(word[max(end - 3, 0):end]):
                piece = word[end - size:end] if size <= end else ""
                if piece in self.pieces and total[end - size] + self.scores[piece] > score:
                    best, score = piece, total[end - size] + self.scores[piece]
            last.append(best)
            total.append(score)

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` step by step ends with exactly these two pieces.

        Each piece merges as it would alone until the two symbols at the border come first.
        """
        next_left, _, ends = self.steps(left)
        next_right, starts, _ = self.steps(right)
        if starts[-1] != right:
            return False
        if not left:
            return True
        i = j = 0
        while True:
            border = -self.scores.get(ends[i] + starts[j], -inf)
            if border < next_left[i] and border <= next_right[j]:
                return False
            if next_left[i] == next_right[j] == inf:
                return True
            if next_left[i] <= next_right[j]:
                i += 1
            else:
                j += 1

    def _steps(self, piece: str) -> tuple[list[float], list[str], list[str]]:
        """Before each merge of the characters of ``piece`` and after the last: the rank of the next
        one, the first symbol and the last."""
        parts, ranks, starts, ends = list(piece), [], [], []
        while True:
            rank, at = min(((-self.scores.get(p, -inf), i) for i, p in enumerate(map(str.__add__, parts, parts[1:]))), default=(inf, 0))
            ranks.append(rank)
            starts.append(parts[0] if parts else "")
            ends.append(parts[-1] if parts else "")
            if rank == inf:
                return ranks, starts, ends
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _spelled(self, char: str) -> list[int]:
        """A character outside the vocabulary, byte by byte if the model has bytes."""
        return [self.byte_ids[b] for b in char.encode()] if self.byte_ids else [self.unknown]


@cache
def load_codec(path: str, merges: bool = True) -> Codec:
    """Read a model file.  ``merges`` tells a byte-pair model from a unigram one."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i): i for i in plain}
    return Codec(pieces, {p: model.get_score(i) for p, i in pieces.items()},
                 [i for i in ids if model.is_byte(i)], merges, model.unk_id())


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 merges: bool = True) -> DataFrame:
    """``id_col``, ``token_ids``, ``n_tokens`` and ``decoded`` for each row of ``docs``.

    ``decoded`` is the text read back from the ids; it equals the text, save that the mark
    character itself reads as a space.  Empty and null texts have no ids; a null text decodes to
    null.  Rows are independent, repeated ones included, and other columns are not read.  The
    model file is sent to the executors with the job.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    id_type = docs.schema[id_col].dataType.simpleString()
    name = model_file.rstrip("/").rsplit("/", 1)[-1]
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_encode(name, merges), f"id {id_type}, token_ids array<int>, n_tokens int, decoded string")
            .withColumnRenamed("id", id_col))


def _encode(name: str, merges: bool, rows: int = 400) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(SparkFiles.get(name), merges)
        try:
            for whole in batches:
                for batch in (whole.slice(at, rows) for at in range(0, whole.num_rows, rows)):
                    texts = batch["text"].to_pylist()
                    ids = codec.encode([t or "" for t in texts])
                    decoded = [None if t is None else d for t, d in zip(texts, codec.decode(ids))]
                    yield pa.record_batch({
                        "id": batch["id"], "token_ids": ids.cast(pa.list_(pa.int32())),
                        "n_tokens": pc.list_value_length(ids).cast(pa.int32()), "decoded": pa.array(decoded, pa.string())})
        finally:
            codec.words.forget()
            release_memory()

    return run
