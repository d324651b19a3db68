"""Helpers shared by the training-data operators."""

from __future__ import annotations

import ctypes

import pyarrow as pa

from marquee.session import save

__all__ = ["WORD_PATTERN", "release_memory", "save"]

#: ASCII white space: what separates words.  Everything else belongs to a word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def release_memory() -> None:
    """Hand a worker's freed memory back to the system, which its next task may not need."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
