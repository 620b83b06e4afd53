"""Benchmark passages in training documents, found by a prefix-filtered set join.

An item's text is cut into windows of ten consecutive words, and a document is contaminated where one
of these windows occurs in it. A window is seen as the set of its five-word shingles: it can only
occur where all of them do, so it is enough to look where its rarest shingle (its prefix) stands.

1. Count how often the benchmark's shingles occur in all documents, and order each window's by that.
2. Join the documents' shingles with the windows' rarest ones.
3. Drop candidates whose window would begin before or end after the document.
4. Compare the words of the rest.

Documents are scanned with a bit set of fixed size that tells which shingles may belong to the
benchmark, so that only those are shuffled; a false alarm costs a row and ends at the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.storage import written_table
from sunledger.llm.words import (
    Words,
    shingle_hashes,
    shingle_starts,
    split_words,
    text_slices,
    word_hashes,
)

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
FILTER_BITS = 1 << 22
#: ``bitmap_construct_agg`` makes bitmaps of so many bits.
BITMAP_BITS = 1 << 15


def item_windows(items: DataFrame) -> DataFrame:
    """Distinct windows of all items: ``window`` (its words), ``size``, ``shingles``, ``items``.

    An item of fewer than ten words is one window. ``items`` holds the ids as text; an item without
    id has its windows, but adds no id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b)):
            words, out = split_words(batch.column(1)), []
            hashes = word_hashes(words)
            for item, a, b in zip(batch.column(0).to_pylist(), words.first, words.first[1:]):
                size = min(WINDOW_WORDS, b - a)
                for start in range(a, b - size + 1) if size else ():
                    shingles = shingle_hashes(hashes[start:start + size],
                                              min(SHINGLE_WORDS, size))
                    out.append((item, words.text(start, start + size), size,
                                shingles.view(np.int64)))
            ids, texts, sizes, shingles = zip(*out) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.string()), pa.array(texts, pa.string()),
                 pa.array(sizes, pa.int32()), pa.array(shingles, pa.list_(pa.int64()))],
                ["item", "window", "size", "shingles"])

    rows = items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        cut, "item string, window string, size int, shingles array<long>")
    return rows.groupBy("window", "size", "shingles").agg(F.collect_set("item").alias("items"))


def shingle_filter(shingles: DataFrame) -> bytes:
    """A bit set of fixed size with the bits of all ``shingle`` values set."""
    bit = F.pmod("shingle", F.lit(FILTER_BITS))
    parts = (shingles.select(bit.alias("bit")).groupBy(F.expr(f"bit div {BITMAP_BITS}").alias("part"))
             .agg(F.bitmap_construct_agg(F.col("bit") % BITMAP_BITS).alias("bits")).collect())
    out = bytearray(FILTER_BITS // 8)
    for row in parts:
        at = row["part"] * BITMAP_BITS // 8
        out[at:at + BITMAP_BITS // 8] = row["bits"]
    return bytes(out)


def _hits(words: Words, hashes: np.ndarray, sizes: list[int], bits: np.ndarray
          ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per shingle size, the first words and hashes of shingles that pass the filter."""
    for size in sizes:
        shingles = shingle_hashes(hashes, size)
        bit = (shingles.view(np.int64) % FILTER_BITS).astype(np.int64)
        at = np.flatnonzero(bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
        at = at[shingle_starts(words, size)[at]]
        yield size, at, shingles[at].view(np.int64)


def shingle_counts(docs: DataFrame, bits: bytes, sizes: list[int]) -> DataFrame:
    """How often each shingle that passes the filter occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, np.uint8)
        for batch in (s for b in batches for s in text_slices(b)):
            words = split_words(batch.column(0))
            found = [h for _, _, h in _hits(words, word_hashes(words), sizes, bits)]
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)],
                                             ["shingle", "times"])

    return (docs.select("text").mapInArrow(count, "shingle long, times long")
            .groupBy("shingle").agg(F.sum("times").alias("times")))


def _candidates(docs: DataFrame, bits: bytes, sizes: list[int]) -> DataFrame:
    """A row per prefix shingle in a document, with the words around it; one row where none is."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, np.uint8)
        for batch in (s for b in batches for s in text_slices(b)):
            words = split_words(batch.column(2))
            n_words = np.diff(words.first)
            rows = [(i, None, None, None, None) for i in range(len(n_words))]
            for size, at, shingles in _hits(words, word_hashes(words), sizes, bits):
                around = WINDOW_WORDS - size if size == SHINGLE_WORDS else 0
                text = np.searchsorted(words.first, at, "right") - 1
                for i, word, shingle in zip(text.tolist(), at.tolist(), shingles.tolist()):
                    low = max(word - around, int(words.first[i]))
                    high = min(word + size + around, int(words.first[i + 1]))
                    rows.append((i, word - int(words.first[i]), shingle, word - low,
                                 words.text(low, high)))
            i, position, shingle, lead, context = zip(*rows)
            i = pa.array(i, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(i), batch.column(1).take(i),
                 pa.array(n_words.astype(np.int64)).take(i), pa.array(position, pa.int64()),
                 pa.array(shingle, pa.int64()), pa.array(lead, pa.int64()),
                 pa.array(context, pa.string())],
                ["row", "doc_id", "n_words", "position", "shingle", "lead", "context"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id(), "doc_id", "text").mapInArrow(
        find, f"row long, doc_id {kind}, n_words long, position long, shingle long, lead long,"
              " context string")


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of every document stands in windows of the benchmark's items.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``items`` (ids with occurring windows, as sorted text) and
    ``contaminated``.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII; ASCII letters
    count as lower case. A null or empty text has no words and no hits, and an item without words
    has no window. Repeated documents and items each count. Other columns are ignored.
    """
    windows = written_table(item_windows(items), "benchmark_windows")
    each = windows.select("window", F.posexplode("shingles").alias("offset", "shingle"))
    sizes = [r[0] for r in windows.select(
        F.least("size", F.lit(SHINGLE_WORDS))).distinct().collect()]
    counts = shingle_counts(docs, shingle_filter(each), sizes) if sizes else each.groupBy(
        "shingle").agg(F.count("*").alias("times"))
    rarest = each.join(counts, "shingle", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "offset", "shingle"))
        .alias("prefix"))
    prefixes = written_table(
        windows.join(rarest, "window").where("prefix.times > 0").select(
            F.col("prefix.shingle").alias("shingle"), F.col("prefix.offset").alias("offset"),
            "window", F.col("size").cast("long").alias("size"), "items"), "benchmark_prefixes")
    start = F.col("position") - F.col("offset")
    words = F.slice(F.split("context", " "), (F.col("lead") - F.col("offset") + 1).cast("int"),
                    F.col("size").cast("int"))
    found = _candidates(docs, shingle_filter(prefixes), sizes).join(
        prefixes.withColumnRenamed("shingle", "_shingle"),
        (F.col("shingle") == F.col("_shingle")) & (start >= 0)
        & (start + F.col("size") <= F.col("n_words"))
        & F.when(F.col("lead") >= F.col("offset"), F.array_join(words, " ") == F.col("window")),
        "left")
    spans = F.array_sort(F.collect_set(F.when(F.col("window").isNotNull(), F.struct(
        start.alias("start"), (start + F.col("size")).alias("end")))))
    grouped = found.groupBy("row", "doc_id", "n_words").agg(
        spans.alias("spans"), F.collect_set("items").alias("items"))
    none = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("upto"))
    hit = F.aggregate("spans", none, lambda done, s: F.struct(
        (done["hit"] + F.greatest(s["end"] - F.greatest(s["start"], done["upto"]), F.lit(0)))
        .alias("hit"), F.greatest(s["end"], done["upto"]).alias("upto")), lambda done: done["hit"])
    return grouped.select(
        "doc_id", "n_words", hit.alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        (F.size("spans") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of ``docs`` in which no window of the items occurs."""
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("key")).alias("doc_id"), "text")
    found = contaminated_documents(keyed, items).where("contaminated").select(
        F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.key").alias("_key"))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"])
                     & (F.xxhash64(docs["text"]) == found["_key"]), "left_anti")
