"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits: a bit is set when more than half of the hashes of a text's word
shingles have it set. Texts that share most shingles get fingerprints that differ in few bits.

Linking all fingerprints within ``max_distance`` bits takes three steps, each exact:

1. The bits are cut into blocks, so that two close fingerprints agree in several whole blocks.
   Fingerprints meet only where such a choice of blocks is equal.
2. For every distinct fingerprint the distances to fixed reference fingerprints (pivots) are
   computed once. Two fingerprints are at least as far apart as their distances to any pivot
   differ, so a pair is discarded when one coordinate differs by more than ``max_distance``.
3. The bits of the surviving pairs are compared.

Texts with equal fingerprints are one node, so a text copied a million times costs one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sunledger.llm.components import connected_components
from sunledger.llm.storage import shared_copy

BITS = 64
HASH_SEED = 42
PIVOTS = 16
#: Blocks beyond ``max_distance``: close fingerprints agree in at least so many whole blocks.
EQUAL_BLOCKS = 3


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text; 0 for a text without words.

    ASCII letters count as lower case and words are what ASCII white space separates. A text of
    fewer than ``shingle_words`` words has one shingle, all of it. Repeated shingles count anew.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    joined = b" ".join(words)
    after = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], after[:-shingle_words])).tolist()
    ends = (after[shingle_words - 1:] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)],
                      dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 100_000):
        octets = hashes[part:part + 100_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text",
                 doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``fingerprint`` (as a signed long) and ``text_key``, a hash of the exact text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                 np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64)), batch.column(2)],
                ["doc_id", "fingerprint", "text_key"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(text).alias("text_key")).mapInArrow(
        read, f"doc_id {kind}, fingerprint long, text_key long")


def pivot_fingerprints(count: int = PIVOTS) -> list[int]:
    """Reference fingerprints: the same random ones everywhere, about 32 bits from each other."""
    return np.random.default_rng(7).integers(-2**63, 2**63 - 1, count, dtype=np.int64).tolist()


def _block_keys(bits: Column, max_distance: int) -> Column:
    """A key for every choice of ``EQUAL_BLOCKS`` blocks: the choice and the bits in it."""
    blocks = max_distance + EQUAL_BLOCKS
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = (m - (1 << BITS) if m >> (BITS - 1) else m
              for m in (sum(c) for c in combinations(masks, EQUAL_BLOCKS)))
    return F.array(*(F.struct(F.lit(i).alias("choice"), bits.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)))


def close_pairs(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of fingerprints that differ in 1 to ``max_distance`` bits.

    ``prints`` has one column, ``fingerprint``, without repeats. A pair may come more than once.
    """
    pivots = F.array(*(F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p).cast("long")))
                       .cast("tinyint") for p in pivot_fingerprints()))
    table = (prints.select("fingerprint", pivots.alias("distances"))
             .select("*", F.explode(_block_keys(F.col("fingerprint"), max_distance)).alias("key"))
             .select("fingerprint", "distances", "key.choice", "key.bits"))
    a, b = table.alias("a"), table.alias("b")
    coordinates = [F.abs(F.col("a.distances")[i] - F.col("b.distances")[i]) for i in range(PIVOTS)]
    differing = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    return a.join(b, (F.col("a.choice") == F.col("b.choice")) & (F.col("a.bits") == F.col("b.bits"))
                  & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                  & (F.greatest(*coordinates) <= max_distance)
                  & (differing <= max_distance)).select(
        F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """:func:`fingerprints` of every row, the ``group`` that links connect, and its smallest id."""
    prints = shared_copy(fingerprints(docs, shingle_words))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(close_pairs(nodes.select("fingerprint"), max_distance))
    members = nodes.join(linked.select(F.col("id").alias("fingerprint"), "component"),
                         "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))
    ids = members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return prints.join(members.join(ids, "group").drop("first_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents that links of close fingerprints connect, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` of the group.

    Null and empty texts have fingerprint zero and form a group like any other. Rows that repeat
    a ``doc_id`` are kept. A row without ``doc_id`` joins its group by its text; where no row of a
    group has an id, ``component_id`` is null. Other columns are ignored.
    """
    return _grouped(docs, shingle_words, max_distance).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def keep_first_of_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
                        ) -> DataFrame:
    """Rows of ``docs``, one for each group of :func:`near_duplicates`: its smallest ``doc_id``.

    Rows without an id stay only where no row of their group has one. Ties go to the text with
    the smallest hash, and of rows that share id and text one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    kept = (_grouped(docs, shingle_words, max_distance).groupBy("group").agg(F.min(row).alias("r"))
            .select(F.col("r.doc_id").alias("_id"), F.col("r.text_key").alias("_key")))
    return (docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"])
                      & (F.xxhash64(docs["text"]) == kept["_key"]), "left_semi")
            .dropDuplicates(["doc_id", "text"]))
