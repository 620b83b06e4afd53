"""Words of UTF-8 text, found and hashed for whole Arrow batches with numpy.

The functions work on the bytes of many texts at once, so that no Python code runs per word.
Work arrays take about forty times the bytes of a slice; :func:`text_slices` bounds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

_BYTES = np.arange(256)
#: Upper-case ASCII letters become lower case; every other byte stays.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: ASCII digits and letters, and every byte of a character beyond ASCII.
ALNUM = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (
    (_BYTES >= 0x41) & (_BYTES <= 0x5A)) | (_BYTES >= 0x80)

_RANDOM = np.random.default_rng(20)
_BYTE_KEYS = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Words of several texts: lower-cased bytes, byte spans and each text's first word."""

    data: np.ndarray      # all bytes, ASCII letters lower-cased
    begin: np.ndarray     # per word: first byte
    end: np.ndarray       # per word: byte after the last
    first: np.ndarray     # per text, and one more: index of its first word
    offsets: np.ndarray   # per text, and one more: its first byte

    def text(self, start: int, stop: int) -> str:
        """The words from ``start`` up to ``stop``, joined by single spaces."""
        return b" ".join(self.data[b:e].tobytes() for b, e in
                         zip(self.begin[start:stop], self.end[start:stop])).decode()


def text_slices(batch: pa.RecordBatch, column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts pass ``most`` bytes; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, size in enumerate(sizes.tolist()):
        if total + size > most and i > start:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = ALNUM) -> Words:
    """Split texts into maximal runs of the bytes that ``word_bytes`` marks."""
    data, offsets = utf8_bytes(texts)
    inside = word_bytes[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    before[offsets] = False          # a word never spans two texts
    begin = np.flatnonzero(inside & ~before[:-1])
    after[offsets] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(LOWER[data], begin, end, np.searchsorted(begin, offsets), offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash per word, the same in every batch and process."""
    lengths = words.end - words.begin
    if not len(lengths):
        return np.zeros(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    weights = np.cumprod(np.full(lengths.max(), _STEP))
    terms = _BYTE_KEYS[words.data[within + np.repeat(words.begin, lengths)]] * weights[within]
    return mix(np.add.reduceat(terms, starts))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive words; texts are not told apart here."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, np.uint64(size))
    for k in range(size):
        total = total * _STEP + hashes[k:k + count]
    return mix(total)


def shingle_starts(words: Words, size: int) -> np.ndarray:
    """For every index of :func:`shingle_hashes`, whether all its words lie in one text."""
    count = max(0, len(words.begin) - size + 1)
    whole = np.ones(count, bool)
    for k in range(1, size):
        cut = words.first[1:-1] - k   # shingles that begin k words before a text's first word
        whole[cut[(cut >= 0) & (cut < count)]] = False
    return whole
