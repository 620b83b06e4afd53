"""Toxicity scores from compression lengths under two dictionaries.

A compressor with a dictionary writes text shorter the more of it the dictionary holds. Two
zstandard dictionaries are made from labelled documents: one trained on ordinary text, and one that
also holds what toxic texts say and ordinary ones don't. Every text is cut into windows of a few
words, and each window is compressed with both. The bytes that the toxic dictionary saves per window
are summed up in three figures for a text, and a logistic curve turns them into a score. The curve is
fitted on every labelled document, each with dictionaries made from other ones.
"""

from __future__ import annotations

import math
import re
import warnings
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8
DICTIONARY_BYTES = 24_000
#: Fixed, since the compressor's own choice changes with the size of the dictionary. With a target
#: length, letters outside a match keep their full length, so that a match saves as much as it can.
COMPRESSION = {"window_log": 15, "chain_log": 14, "hash_log": 15, "search_log": 1, "min_match": 6,
               "target_length": 1, "strategy": zstandard.STRATEGY_FAST, "write_content_size": False,
               "write_checksum": False, "write_dict_id": False}
#: Labelled documents to learn from, at most; all of their text counts.
SAMPLE_DOCS = 8_000
#: Parts of the sample that take turns in fitting the curve.
FOLDS = 3
#: Log-likelihood ratio from which a piece counts as typical of toxic text, and its least excess.
TYPICAL, EXCESS = 30.0, 5.0
PIECE_BYTES = range(6, 11)
THRESHOLD = 0.7
#: The compressor finds no match that begins in the last eight bytes of a dictionary or a window.
#: These follow both, and differ so that they never match each other.
DICTIONARY_END, WINDOW_END = bytes(8), bytes(range(1, 9))

_GAP = re.compile(rb"[\s!-/:-@\[-`{-~]+")


def windows(text: str | None) -> list[bytes]:
    """A text's words in lower case, eight at a time, with a space before and after each."""
    words = [w for w in _GAP.split((text or "").encode().lower()) if w]
    return [b" " + b" ".join(words[i:i + WINDOW_WORDS]) + b" "
            for i in range(0, len(words), WINDOW_WORDS)]


@dataclass(frozen=True)
class Model:
    """Both dictionaries and the curve's weights: a constant and one for each figure.

    A model that found too little to learn from isn't ``learned`` and scores all texts alike.
    """

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]
    learned: bool = True

    def score(self, text: str | None) -> float:
        """How likely a text is toxic, from 0 to 1; a text without words has the least figures."""
        return _curve(np.dot(self.weights, [1.0, *figures(windows(text), self)]))


@cache
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary)
    parameters = zstandard.ZstdCompressionParameters(**COMPRESSION)
    held.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=parameters)


def figures(parts: list[bytes], model: Model) -> list[float]:
    """Bytes saved by the toxic dictionary: on average, in the best fifth and in the best window."""
    if not parts:
        return [0.0, 0.0, 0.0]
    ordinary, toxic = _compressor(model.ordinary).compress, _compressor(model.toxic).compress
    saved = sorted((len(ordinary(p)) - len(toxic(p)) for p in (p + WINDOW_END for p in parts)),
                   reverse=True)
    best = saved[:max(1, len(saved) // 5)]
    return [sum(saved) / len(saved), sum(best) / len(best), float(saved[0])]


def _curve(x: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _pieces(word: bytes) -> list[bytes]:
    """A word with the spaces around it, and its beginnings with the space before."""
    word = b" " + word + b" "
    return [word, *(word[:k] for k in PIECE_BYTES if k < len(word))]


def _texts_with(texts: list[list[bytes]]) -> Counter:
    """How many texts hold each piece."""
    return Counter(p for parts in texts for p in
                   {p for word in {w for part in parts for w in part.split()} for p in _pieces(word)})


def _contexts(texts: list[list[bytes]], pieces: set[bytes]) -> dict[bytes, int]:
    """How many different words follow each of the pieces."""
    after: dict[bytes, set[bytes]] = {p: set() for p in pieces}
    for part in (part for parts in texts for part in parts):
        words = part.split()
        for word, following in zip(words, words[1:]):
            for piece in pieces.intersection(_pieces(word)):
                after[piece].add(following)
    return {p: len(words) for p, words in after.items()}


def typical_pieces(toxic: list[list[bytes]], ordinary: list[list[bytes]]) -> list[bytes]:
    """Pieces that far more toxic than ordinary texts hold, the most telling first.

    A piece counts as often as different words follow it, at most: what stands in many copies of
    one text is followed by the same word in all of them.
    """
    held, usual = _texts_with(toxic), _texts_with(ordinary)
    n, m = len(toxic), len(ordinary)

    def fit(k: int, of: int, share: float) -> float:
        return (k and k * math.log(share)) + (of - k and (of - k) * math.log(1 - share))

    def ratio(k: int, j: int) -> float:
        if k < 3 or k * m <= EXCESS * j * n:
            return 0.0
        both = (k + j) / (n + m)
        return 2 * (fit(k, n, k / n) + fit(j, m, j / m) - fit(k, n, both) - fit(j, m, both))

    likely = {p for p, k in held.items() if ratio(k, usual[p]) > TYPICAL}
    ranked = sorted((-ratio(min(held[p], k), usual[p]), -len(p), p)
                    for p, k in _contexts(toxic, likely).items())
    kept: list[bytes] = []
    for worth, _, piece in ranked:
        if -worth > TYPICAL and not any(piece in k or k in piece for k in kept):
            kept.append(piece)
    return kept


def _dictionaries(samples: list[tuple[bool, list[bytes]]]) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary, of equal length."""
    toxic = [parts for label, parts in samples if label]
    ordinary = [parts for label, parts in samples if not label]
    base = zstandard.train_dictionary(
        DICTIONARY_BYTES, [w for parts in ordinary for w in parts]).as_bytes()
    added = b"".join(reversed(typical_pieces(toxic, ordinary))) + DICTIONARY_END
    return base + b"\0" * len(added), base + added


def fit_model(samples: list[tuple[bool, list[bytes]]]) -> Model:
    """Learn from ``(toxic, windows)`` of labelled texts.

    With fewer than ``FOLDS`` texts of either label, or too little ordinary text to train a dictionary
    on, there is a warning, and every text gets the share of toxic samples as its score.
    """
    samples = sorted(samples, key=lambda sample: sample[0])      # every fold gets its share of both
    toxic = sum(label for label, _ in samples)
    try:
        if min(toxic, len(samples) - toxic) < FOLDS:
            raise ValueError(f"{toxic} of {len(samples)} labelled texts are toxic")
        figured = []
        for fold in range(FOLDS):
            model = Model(*_dictionaries([s for i, s in enumerate(samples) if i % FOLDS != fold]), ())
            figured += [(label, [1.0, *figures(parts, model)]) for label, parts in samples[fold::FOLDS]]
        both = _dictionaries(samples)
    except (ValueError, zstandard.ZstdError) as error:
        warnings.warn(f"too few labels to learn toxicity from: {error}", stacklevel=2)
        share = (toxic + 0.5) / (len(samples) + 1) if toxic else 1e-9
        return Model(b"\0" * 8, b"\0" * 8, (math.log(share / (1 - share)), 0.0, 0.0, 0.0), False)
    return Model(*both, _logistic(np.array([x for _, x in figured]),
                                  np.array([float(label) for label, _ in figured])))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression with a slight pull towards zero, by Newton's method."""
    pull, w = np.diag([1e-6] + [1e-2] * (x.shape[1] - 1)), np.zeros(x.shape[1])
    for _ in range(25):
        p = _curve(x @ w)
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (y - p) - pull @ w)
    return tuple(w.tolist())


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a :class:`Model` on a bounded sample of the labelled documents.

    Up to ``SAMPLE_DOCS`` labels are drawn by a hash of their ids, none of them held out. Labels
    without ``toxic`` value or id are passed over.
    """
    drawn = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
             .select("doc_id", (F.col("toxic") == 1).alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "toxic").limit(SAMPLE_DOCS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = pa.array([windows(t.as_py()) for t in batch.column(2)], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), parts],
                                             ["place", "toxic", "windows"])

    rows = docs.join(F.broadcast(drawn), "doc_id").select(
        F.xxhash64("doc_id", "text"), "toxic", "text").mapInArrow(
        cut, "place long, toxic boolean, windows array<binary>").toArrow().sort_by("place")
    return fit_model(list(zip(rows["toxic"].to_pylist(), rows["windows"].to_pylist())))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Rows of ``docs`` with ``score``, from 0 to 1, for the whole text.

    Null and empty texts are scored as texts without toxic windows. A column of ``docs`` that is
    called ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return docs.withColumn("score", score("text"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``docs`` whose score lies below ``threshold``; the columns stay."""
    scored = score_toxicity(docs.select(F.struct(*docs.columns).alias("row"), "text"),
                            train(docs, labels))
    return scored.where(F.col("score") < threshold).select("row.*")
