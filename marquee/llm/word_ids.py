"""Put the ids of whole texts together from those of their words."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordIds:
    """Remembers the ids of up to ``most`` words and then starts afresh.

    ``encode_new`` gives the ids of words not seen before, as a large list for each.
    """

    def __init__(self, encode_new: Callable[[list], pa.Array], most: int):
        self.encode_new, self.most = encode_new, most
        self.forget()

    def forget(self) -> None:
        """Free the memory that remembered words take."""
        self.known: dict[str | bytes, int] = {}
        self.ids = pa.array([], pa.large_list(pa.int32()))

    def of_texts(self, texts: list[list[str]]) -> pa.Array:
        """The ids of each text, given as a list of words."""
        self._learn(set(chain.from_iterable(texts)))
        ends = np.cumsum([0, *map(len, texts)])
        return self._joined(np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64, ends[-1]), ends)

    def of_numbered(self, words: list[str] | list[bytes], number: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The ids of each text, if all their words in a row are places in ``words``; texts lie between ``ends``."""
        self._learn(set(words))
        return self._joined(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[number], ends)

    def _learn(self, distinct: set) -> None:
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > self.most:
            self.forget()
            new = distinct
        if new:
            words = sorted(new)
            self.ids = pa.concat_arrays([self.ids, self.encode_new(words)])
            self.known.update(zip(words, range(len(self.known), len(self.ids))))

    def _joined(self, number: np.ndarray, ends: np.ndarray) -> pa.Array:
        found = self.ids.take(pa.array(number))
        return pa.LargeListArray.from_arrays(pc.take(found.offsets, pa.array(ends)), found.values)


def decode_ids(ids: pa.Array, texts: pa.Array) -> list[str]:
    """Each list of ``ids`` as text; ``texts`` has the bytes of every id as large binary.

    Bytes that form no character become replacement marks.
    """
    joined = texts.take(ids.values)
    ends = pc.take(pa.Array.from_buffers(pa.int64(), len(joined) + 1, [None, joined.buffers()[1]]), ids.offsets).to_pylist()
    whole = memoryview(joined.buffers()[2] or b"")
    return [str(whole[a:b], "utf-8", "replace") for a, b in zip(ends, ends[1:])]
