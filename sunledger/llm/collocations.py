"""Words that stand together more often than chance would have it, per language.

Frequent phrases are found by partitioning, after Savasere, Omiecinski and Navathe. The corpus is cut
into a few large shards. A phrase that occurs ``min_count`` times in all must occur at least
``min_count / SHARDS`` times in one of them, so it is enough to

1. mine every shard completely at that lower support: first words, then pairs of frequent words, then
   longer phrases of frequent pairs;
2. unite what is frequent in any shard;
3. count those phrases, and only those, in all texts, by their exact words.

A shard is a set of partitions and is counted by as many tasks, so it may be larger than any machine's
memory. Steps 1 and 2 only choose what step 3 counts: they may let too much pass, never too little,
and it doesn't matter if the shards are cut anew for each step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sunledger.llm.bit_sets import bit_set, may_hold
from sunledger.llm.phrases import Phrases, phrases
from sunledger.llm.storage import written_table
from sunledger.llm.words import mix, split_words, text_slices

SHARDS = 8
MAX_WORDS = 5
MIN_COUNT = 100
UNKNOWN_LANGUAGE = "und"

#: A piece of text ends at these bytes; no phrase goes beyond it.
PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORD_BYTES = ~PIECE_ENDS & ~np.isin(np.arange(256), list(b" \t"))

#: Bits of a phrase's hash that shards count by. Short hashes make small shuffles; phrases that share one
#: are counted together, which lets more pass to the exact count.
SHARD_HASH_BITS = 40

#: Groups into which a language's phrases are dealt before the best of each are compared.
RANK_GROUPS = 64


@dataclass(frozen=True)
class _Batch:
    """The words of a batch, their pieces and the languages of their texts."""

    words: Phrases
    piece: np.ndarray      # per word: equal only within one piece of one text
    key: np.ndarray        # per word: a hash of its text's language
    language: np.ndarray   # per word: index into ``languages``
    languages: pa.Array

    def hashes(self, start: np.ndarray, size: int) -> np.ndarray:
        """Hashes of phrases that begin at ``start``; equal words of two languages differ."""
        return mix(self.words.hashes(start, start + size) ^ self.key[start])

    def starts(self, size: int) -> np.ndarray:
        """First words of all phrases of ``size`` words."""
        last = max(len(self.piece) - size + 1, 0)
        return np.flatnonzero(self.piece[:last] == self.piece[size - 1:][:last])


def _read(batch: pa.RecordBatch) -> _Batch:
    found = split_words(batch.column("text"), WORD_BYTES)
    ends = np.cumsum(PIECE_ENDS[found.data])
    n_words = np.diff(found.first)
    text = np.repeat(np.arange(len(n_words)), n_words)
    named = pc.dictionary_encode(batch.column("lang"))
    keys = np.array([xxh64_intdigest(name) for name in named.dictionary.to_pylist()], np.uint64)
    language = named.indices.to_numpy(zero_copy_only=False)[text]
    return _Batch(phrases(found), ends[found.begin] + text if len(text) else text,
                  keys[language], language, named.dictionary)


def _phrase_starts(batch: _Batch, size: int, words: bytes, pairs: bytes | None) -> np.ndarray:
    """First words of phrases whose words, and pairs of neighbours where given, are all frequent."""
    every = np.arange(len(batch.piece))
    if pairs is None:
        parts, width = may_hold(words, batch.hashes(every, 1)), 1
    else:
        parts, width = np.zeros(len(every), bool), 2
        two = batch.starts(2)
        parts[two] = may_hold(pairs, batch.hashes(two, 2))
    start = batch.starts(size)
    good = np.ones(len(start), bool)
    for k in range(size - width + 1):
        good &= parts[start + k]
    return start[good]


def _shard_counts(docs: DataFrame, sizes: range, words: bytes | None = None,
                  pairs: bytes | None = None) -> DataFrame:
    """``shard``, ``phrase`` (a hash) and ``times``, for phrases of the given numbers of words."""
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = shared.value
        for piece in (s for b in batches for s in text_slices(b)):
            batch = _read(piece)
            for size in sizes:
                start = (np.arange(len(batch.piece)) if words is None
                         else _phrase_starts(batch, size, words, pairs))
                short = batch.hashes(start, size) & np.uint64((1 << SHARD_HASH_BITS) - 1)
                values, times = np.unique(short, return_counts=True)
                shard = np.full(len(values), piece.column("shard")[0].as_py(), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard), pa.array(values.view(np.int64)), pa.array(times)],
                    ["shard", "phrase", "times"])

    rows = docs.withColumn("shard", F.spark_partition_id() % SHARDS)
    return rows.mapInArrow(count, "shard int, phrase long, times long").groupBy(
        "shard", "phrase").agg(F.sum("times").alias("times"))


def _candidate_counts(docs: DataFrame, words: bytes, pairs: bytes, longer: bytes) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``times`` of every candidate over all texts.

    The row of size 0 holds the number of a language's words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs, longer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, longer = shared.value
        for piece in (s for b in batches for s in text_slices(b)):
            batch = _read(piece)
            total = np.bincount(batch.language, minlength=len(batch.languages))
            yield _counted(batch.languages, 0, pa.array([""] * len(total)), total)
            for size in range(1, MAX_WORDS + 1):
                start = _phrase_starts(batch, size, words, pairs if size > 1 else None)
                hashes = batch.hashes(start, size)
                if size > 2:
                    passed = may_hold(longer, hashes)
                    start, hashes = start[passed], hashes[passed]
                _, first, times = np.unique(hashes, return_index=True, return_counts=True)
                start = start[first]
                yield _counted(batch.languages.take(pa.array(batch.language[start])), size,
                               batch.words.texts(start, start + size), times)

    return (docs.mapInArrow(count, "lang string, size int, phrase string, times long")
            .groupBy("lang", "size", "phrase").agg(F.sum("times").alias("times")))


def _counted(lang: pa.Array, size: int, phrase: pa.Array, times: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [lang, pa.array(np.full(len(times), size, np.int32)), phrase,
         pa.array(times.astype(np.int64))], ["lang", "size", "phrase", "times"])


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Exact counts of all phrases of 1 to 5 words that occur ``min_count`` times in a language.

    Returns ``lang``, ``size`` (words), ``phrase`` and ``times``, and for each language a row of size
    0 with the number of all its words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
                        .alias("lang"), "text")
    local = min_count / SHARDS
    words = bit_set(_shard_counts(texts, range(1, 2)).groupBy("phrase").agg(
        F.sum("times").alias("times")).where(F.col("times") >= min_count).select("phrase"))
    pairs = bit_set(_shard_counts(texts, range(2, 3), words)
                    .where(F.col("times") >= local).select("phrase"))
    longer = bit_set(_shard_counts(texts, range(3, MAX_WORDS + 1), words, pairs)
                     .where(F.col("times") >= local).select("phrase"))
    return _candidate_counts(texts, words, pairs, longer).where(
        (F.col("size") == 0) | (F.col("times") >= min_count))


def _joined(words: Column, start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def _score(n: str, a: str, left: str, right: str) -> Column:
    """``1000 * a * n / (left * right)``, rounded down, exact beyond 64 bits."""
    return F.expr(f"(cast({a} as decimal(14,0)) * cast({n} as decimal(16,0)) * 1000BD)"
                  f" div (cast({left} as decimal(14,0)) * cast({right} as decimal(14,0)))")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase of 2 to 5 words occurs ``a`` times, its first part ``l`` and the rest ``r`` times among
    ``n`` words. Its score is 1000 * a * n / (l * r) for the cut into two parts that makes it least,
    the earliest such cut. A phrase that never occurs outside one longer phrase is left out. Equal
    scores go by ``a``, then by the phrase.

    Texts are split into pieces at punctuation and line ends, and pieces at spaces and tabs; ASCII
    letters count as lower case. Null and empty texts have no words, a null ``lang`` is ``und``, and
    repeated rows count again. Other columns are ignored. Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    counts = written_table(frequent_phrases(docs, min_count), "phrase_counts")
    totals = counts.where("size = 0").select("lang", F.col("times").alias("n"))
    found = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), "times")
    cuts = found.select(
        "lang", "phrase", F.col("times").alias("a"), "words", "size",
        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _joined(F.col("words"), 1, F.col("cut")).alias("left"),
        _joined(F.col("words"), F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    cuts = (cuts.join(part.select("lang", F.col("part").alias("left"), F.col("times").alias("l")),
                      ["lang", "left"])
            .join(part.select("lang", F.col("part").alias("right"), F.col("times").alias("r")),
                  ["lang", "right"]).join(totals, "lang"))
    scored = (cuts.withColumn("score", _score("n", "a", "l", "r"))
              .groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
              .select("lang", "phrase", "a", "n", "best.score", "best.l", "best.r"))
    inner = found.where("size > 2").select(
        "lang", "words", "size", F.col("times").alias("outer"),
        F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("width")).select(
        "lang", "words", "width", "outer",
        F.explode(F.sequence(F.lit(1), F.col("size") - F.col("width") + 1)).alias("start")).select(
        "lang", _joined(F.col("words"), F.col("start"), F.col("width")).alias("phrase"), "outer")
    whole = inner.groupBy("lang", "phrase").agg(F.max("outer").alias("a"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    dealt = scored.join(whole, ["lang", "phrase", "a"], "left_anti").withColumn(
        "group", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS)))
    best = (dealt.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "group").orderBy(*order))).where(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("rank") <= top))
    return best.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
