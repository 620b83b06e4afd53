"""A reproducible global shuffle of documents into shards.

All rows are numbered in the order of their ids. A keyed permutation then gives every number its
place in the shuffled order, and the place gives shard and slot. The permutation is a Feistel
network: a number is cut into two halves, and each half in turn is moved on by a hash of the other,
which can always be undone. The halves span a rectangle of a few more places than there are rows;
a number that lands on such a surplus place is sent through the network again until it lands on
a real one (cycle walking).

No row is compared with another to find its place, and whoever knows the seed and the row count can
compute the place of any row.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.ordering import with_row_number

ROUNDS = 4


def permuted(rows: DataFrame, number: str, count: int, seed: int, name: str) -> DataFrame:
    """Add ``name``: a permutation of ``number``, which runs from 0 to ``count`` - 1."""
    width = isqrt(max(count, 1) - 1) + 1
    height = -(-max(count, 1) // width)
    surplus = width * height - count

    def network(value: str) -> str:
        moved = f"(s.a + pmod(xxhash64(s.b, k, {seed}L), {width}L)) % {width}L"
        return (f"aggregate(sequence(1, {ROUNDS}),"
                f" named_struct('a', {value} div {height}L, 'b', {value} % {height}L),"
                f" (s, k) -> named_struct('a', {moved},"
                f" 'b', (s.b + pmod(xxhash64({moved}, -k, {seed}L), {height}L)) % {height}L),"
                f" s -> s.a * {height}L + s.b)")

    # A walk passes each surplus place once at most, so that many steps always reach a real place.
    walk = (f"aggregate(sequence(1L, {surplus}L), {name},"
            f" (p, i) -> if(p < {count}L, p, {network('p')}))")
    out = rows.withColumn(name, F.expr(network(number)))
    return out.withColumn(name, F.expr(f"if({name} < {count}L, {name}, {walk})")) if surplus else out


def shard(docs: DataFrame, shards: int = 16, seed: int = 1) -> DataFrame:
    """Deal all rows into ``shards`` whose row counts differ by one at most.

    Returns ``doc_id``, ``size`` (bytes of the text and one more), ``text_crc32``, ``shard``,
    ``slot`` (the place in the shard, without gaps from 0) and ``row_number`` (from 0 by ``doc_id``;
    a null id comes first, and rows that share an id follow each other by checksum and size).

    A null text has size 1 and checksum 0. Repeated rows each get a slot. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    numbered = with_row_number(rows, "doc_id", "text_crc32", "size")
    placed = permuted(numbered, "row_number", numbered.count(), seed, "place")
    return placed.select("doc_id", "size", "text_crc32",
                         (F.col("place") % shards).cast("int").alias("shard"),
                         F.expr(f"place div {shards}").alias("slot"), "row_number")
