"""Documents that share most of their word shingles, found by a set similarity join.

A document is the set of its distinct shingles. Two documents link when their sets have a Jaccard
similarity of at least ``percent``. The join is exact and looks at few pairs:

1. Shingles get one order, rare ones first, from counts in a table of fixed size.
2. Two similar sets share a shingle among their first ones in that order (the prefix), so only
   prefixes are joined. Pairs go where the sets' sizes differ too much (length filter), where too
   little is left after the shared shingle (positional filter), or where what is left falls
   differently into four bins (suffix filter).
3. Each remaining pair is verified once, on the whole sets.

Only what links connect is of interest, so pairs inside a known group need no look. Every set is first
compared with one set per prefix shingle, the one whose shingles are the most common. That joins a
large group of near copies with about as many pairs as it has members. Then the pairs whose sets are
still in different groups follow.
Documents with equal sets are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.bit_sets import bit_set, may_hold
from sunledger.llm.components import connected_components
from sunledger.llm.phrases import phrases
from sunledger.llm.storage import written_table
from sunledger.llm.words import mix, split_words, text_slices

SHINGLE_WORDS = 5
PERCENT = 80

#: Words are what ASCII white space separates.
WORD_BYTES = ~np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))

#: Counters of the rarity table, and how many of them travel in one row.
COUNTERS = 1 << 21
COUNTERS_PER_ROW = 1 << 12
#: Bits for each of the four bins that describe what follows a shingle; larger counts stay at the top.
BIN_BITS = 16
BIN_TOP = (1 << BIN_BITS - 1) - 1


class _Sets:
    """The distinct shingles of a batch's texts, text by text."""

    def __init__(self, texts: pa.Array, shingle_words: int, levels: np.ndarray | None = None):
        """Sorted by ``levels`` of the rarity table where given, then by hash."""
        words = split_words(texts, WORD_BYTES)
        n_words = np.diff(words.first)
        n_all = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
        text = np.repeat(np.arange(len(n_all)), n_all)
        first = np.concatenate(([0], np.cumsum(n_all)))
        start = np.arange(first[-1]) - first[text] + words.first[text]
        stop = np.minimum(start + shingle_words, words.first[text + 1])
        shingles = phrases(words).hashes(start, stop)
        keys = (text,) if levels is None else (levels[_counter(shingles)], text)
        order = np.lexsort((shingles, *keys))
        shingles, text = shingles[order], text[order]
        new = np.ones(len(text), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
        self.shingles = shingles[new]                                        # of all texts
        self.text = text[new]                                                # per shingle
        self.sizes = np.bincount(self.text, minlength=len(n_all))            # per text
        self.first = np.concatenate(([0], np.cumsum(self.sizes)))            # per text, and one more
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(self.shingles))))
        #: A hash of each set, whatever the order of its shingles.
        self.names = mix(sums[self.first[1:]] - sums[self.first[:-1]]
                         + self.sizes.astype(np.uint64)).view(np.int64)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def _rarity_table(docs: DataFrame, shingle_words: int) -> bytes:
    """For every counter, how often shingles that fall on it occur, as eight times the logarithm.

    Each task counts in a table of fixed size; the tables are added up in slices. Different shingles
    may share a counter. That makes the order less sharp, not wrong.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(COUNTERS, np.int64)
        for batch in (s for b in batches for s in text_slices(b)):
            at = _counter(_Sets(batch.column(0), shingle_words).shingles)
            table += np.bincount(at, minlength=COUNTERS)
        if table.any():
            rows = table.astype(np.int32).reshape(-1, COUNTERS_PER_ROW)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(rows)), pa.int32()), pa.array([r.tobytes() for r in rows])],
                ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        levels = [np.minimum(8 * np.log2(1 + c), 255).astype(np.uint8).tobytes()
                  for c in total.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array(levels, pa.binary())], ["part", "levels"])

    parts = (docs.select("text").mapInArrow(count, "part int, counts binary").repartition("part")
             .mapInArrow(add, "part int, levels binary").collect())
    return b"".join(r["levels"] for r in sorted(parts)) or bytes(COUNTERS)


def set_names(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``name`` (a hash of the set of shingles) and ``size`` of the set, for every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b)):
            sets = _Sets(batch.column(1), shingle_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets.names), pa.array(sets.sizes)],
                ["doc_id", "name", "size"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, name long, size long")


def _following(sets: _Sets) -> np.ndarray:
    """Per shingle, how many of the shingles after it fall into each of four bins, in one number."""
    packed = np.zeros(len(sets.text), np.int64)
    for k in range(4):
        upto = np.concatenate(([0], np.cumsum(sets.shingles >> np.uint64(62) == k)))
        after = upto[sets.first[sets.text + 1]] - upto[1:]
        packed |= np.minimum(after, BIN_TOP) << (BIN_BITS * k)
    return packed


def _prefixes(docs: DataFrame, table: bytes, shingle_words: int, percent: int) -> DataFrame:
    """The first shingles of every set: ``shingle``, ``common``, ``name``, ``size``, ``place``, ``after``.

    ``common`` tells how common the set's shingles are on average. Of many near copies, the one that
    is most like the others has the highest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = np.frombuffer(shared.value, np.uint8)
        for batch in (s for b in batches for s in text_slices(b)):
            sets = _Sets(batch.column(0), shingle_words, levels)
            once = np.zeros(len(sets.names), bool)
            once[np.unique(sets.names, return_index=True)[1]] = True
            place = np.arange(len(sets.text)) - sets.first[sets.text]
            size = sets.sizes[sets.text]
            length = size - -(-size * percent // 100) + 1
            at = np.flatnonzero((place < length) & once[sets.text])
            level = np.bincount(sets.text, levels[_counter(sets.shingles)], len(sets.sizes))
            common = (100 * level / np.maximum(sets.sizes, 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets.shingles[at].view(np.int64)), pa.array(common[sets.text[at]]),
                 pa.array(sets.names[sets.text[at]]),
                 pa.array(size[at].astype(np.int32)), pa.array(place[at].astype(np.int32)),
                 pa.array(_following(sets)[at])], ["shingle", "common", "name", "size", "place", "after"])

    return docs.select("text").mapInArrow(
        read, "shingle long, common int, name long, size int, place int, after long")


def _may_link(a: str, b: str, percent: int) -> Column:
    """The length, positional and suffix filters for two rows of the same shingle.

    They hold for the first shingle that two similar sets share, which is enough to find the pair.
    """
    x, y = (lambda c, s=s: F.col(f"{s}.{c}") for s in (a, b))
    both = (x("size") + y("size")).cast("long")
    left_x, left_y = x("size") - x("place") - 1, y("size") - y("place") - 1
    apart = F.lit(0)
    for k in range(4):
        bins = [F.shiftright(c("after"), BIN_BITS * k).bitwiseAND(F.lit(BIN_TOP)) for c in (x, y)]
        apart = apart + F.abs(bins[0] - bins[1])
    needed = both * percent
    return ((100 * F.least(x("size"), y("size")) >= percent * F.greatest(x("size"), y("size")))
            & ((100 + percent) * (1 + F.least(left_x, left_y)) >= needed)
            & ((100 + percent) * (2 + left_x + left_y - apart) >= 2 * needed))


def _verified(docs: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` of set names whose sets are similar."""
    names = pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    shared = docs.sparkSession.sparkContext.broadcast(bit_set(names))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in (s for b in batches for s in text_slices(b)):
            sets = _Sets(batch.column(0), shingle_words)
            _, one = np.unique(sets.names, return_index=True)
            one = one[may_hold(wanted, sets.names[one].view(np.uint64))]
            for part in np.array_split(one, len(one) // 256 + 1):
                shingles = [sets.shingles[sets.first[i]:sets.first[i + 1]].view(np.int64)
                            for i in part]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sets.names[part]), pa.array(shingles, pa.list_(pa.int64()))],
                    ["name", "shingles"])

    sets = written_table(
        docs.select("text").mapInArrow(read, "name long, shingles array<long>")
        .join(names, "name", "left_semi").dropDuplicates(["name"]), "shingle_sets")
    shared_size = F.size(F.array_intersect("x", "y")).cast("long")
    return (pairs.join(sets.select(F.col("name").alias("b"), F.col("shingles").alias("y")), "b")
            .join(sets.select(F.col("name").alias("a"), F.col("shingles").alias("x")), "a")
            .where((100 + percent) * shared_size >= percent * (F.size("x") + F.size("y")))
            .select("a", "b"))


def _pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct pairs of set names, the smaller first."""
    names = F.col(f"{a}.name"), F.col(f"{b}.name")
    return rows.select(F.least(*names).alias("a"), F.greatest(*names).alias("b")).distinct()


def _groups(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``id`` and ``component`` of every set that links connect with one of a smaller name."""
    one_shingle = Window.partitionBy("shingle")
    row = F.struct("common", "name", "size", "place", "after")
    shared = written_table(
        _prefixes(docs, _rarity_table(docs, shingle_words), shingle_words, percent)
        .repartition("shingle")
        .select("shingle", row.alias("x"), F.max(row).over(one_shingle).alias("centre"),
                F.min("name").over(one_shingle).alias("one"),
                F.max("name").over(one_shingle).alias("other"))
        .where("one <> other").drop("one", "other").distinct(), "shared_shingles")
    near = shared.where((F.col("x.name") != F.col("centre.name"))
                        & _may_link("x", "centre", percent))
    pairs = written_table(_pairs(near, "x", "centre"), "pairs_with_centre")
    links = written_table(_verified(docs, pairs, shingle_words, percent), "links_with_centre")

    known = connected_components(links).select(F.col("id").alias("_name"), "component")
    placed = (shared.join(known, F.col("x.name") == F.col("_name"), "left")
              .select("shingle", "x", F.coalesce("component", "x.name").alias("group"))
              .withColumn("main", F.max_by("group", "x").over(one_shingle)))
    others = placed.where(F.col("group") != F.col("main")).select(
        "shingle", F.col("x").alias("y"), F.col("group").alias("other"))
    rest = placed.join(others, "shingle").where(
        (F.col("group") != F.col("other")) & _may_link("x", "y", percent)
        & ((F.col("group") == F.col("main")) | (F.col("x.name") < F.col("y.name"))))
    left = written_table(_pairs(rest, "x", "y").join(pairs, ["a", "b"], "left_anti"), "other_pairs")
    return connected_components(
        links.unionByName(_verified(docs, left, shingle_words, percent)))


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
                ) -> DataFrame:
    """Group documents that links of similar shingle sets connect, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest ``doc_id`` of its group.

    ASCII letters count as lower case. A text of fewer than ``shingle_words`` words has one shingle,
    all of it. Null, empty and blank texts have an empty set and are alone in their group. Rows that
    repeat a ``doc_id`` are kept; where no row of a group has an id, ``component_id`` is null. Other
    columns are ignored. Sets and shingles are known by 64-bit hashes.
    """
    named = written_table(set_names(docs, shingle_words), "set_names")
    nodes = named.where("size > 0").groupBy("name").agg(F.min("doc_id").alias("first_id"))
    groups = _groups(docs, shingle_words, percent).withColumnRenamed("id", "name")
    members = nodes.join(groups, "name", "left").select(
        "name", "first_id", F.coalesce("component", "name").alias("group"))
    ids = members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return named.join(members.join(ids, "group").select("name", "component_id"), "name", "left"
                      ).select("doc_id", F.col("size").alias("n_shingles"),
                               F.when(F.col("size") == 0, F.col("doc_id"))
                               .otherwise(F.col("component_id")).alias("component_id"))
