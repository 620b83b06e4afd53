"""Runs of consecutive words, hashed for whole Arrow batches with numpy.

:mod:`sunledger.llm.words` finds the words. Here their bytes are laid out with one space between
words, so that a phrase is a slice of that layout, whatever white space stood between its words. The
hash of any slice follows from two running sums, so a phrase costs the same at every length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sunledger.llm.words import Words, mix

_RANDOM = np.random.default_rng(12)
_BYTE_KEYS = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept for the next batch."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


@dataclass(frozen=True)
class Phrases:
    """Words of several texts laid out so that every phrase is one slice of ``data``."""

    data: np.ndarray    # the words' bytes, a space after each word
    begin: np.ndarray   # per word: its first byte in ``data``
    end: np.ndarray     # per word: the byte after its last
    sums: np.ndarray    # running sums over ``data``, from which slices are hashed

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the words from ``start`` up to ``stop``, for arrays of word indexes.

        Equal words give equal hashes in every batch and process.
        """
        a, b = self.begin[start], self.end[stop - 1]
        return mix((self.sums[b] - self.sums[a]) * _powers_up_to(len(self.sums))[1][a])

    def texts(self, start: np.ndarray, stop: np.ndarray) -> pa.Array:
        """The words from ``start`` up to ``stop``, joined by spaces."""
        a = self.begin[start]
        lengths = self.end[stop - 1] - a
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        at = np.arange(offsets[-1]) + np.repeat(a - offsets[:-1], lengths)
        return pa.LargeStringArray.from_buffers(
            len(a), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[at])
        ).cast(pa.string())


def phrases(words: Words) -> Phrases:
    """Lay out the words of a batch."""
    size = len(words.data)
    step = np.zeros(size + 1, np.int8)
    step[words.begin] += 1
    step[words.end] -= 1
    inside = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
    kept = inside.copy()
    kept[words.end[words.end < size]] = True
    place = np.concatenate(([0], np.cumsum(kept)))
    data = np.where(inside, words.data, np.uint8(32))[kept]
    terms = _BYTE_KEYS[data] * _powers_up_to(len(data) + 1)[0][:len(data)]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))
    return Phrases(data, place[words.begin], place[words.end], sums)
