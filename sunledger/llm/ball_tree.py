"""The documents that match a query best, by exact inner-product search in ball trees.

A document's score for a query is an inner product: how often the query has each term, times what the
term counts for in the document. Only terms of queries matter, so a document is a short sparse vector.

Every task puts its documents into ball trees. A node knows the centre of its documents and their
largest distance from it, which bounds every score below it. A query visits nodes from the highest
bound down and stops where no bound reaches its current last place. Bounds are computed in floating
point and rounded up by more than their error; scores are computed at the leaves in whole numbers. The
best of every task are then ranked against each other.

Queries are sent to the tasks in blocks of limited size, and each block reads the documents anew.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.phrases import phrases
from sunledger.llm.words import split_words, text_slices

TOP = 10
LEAF_ROWS = 64
#: A tree is closed once its vectors have so many entries.
TREE_ENTRIES = 2_000_000
#: Queries are searched in blocks of about so many characters.
BLOCK_CHARS = 1_000_000


class SparseRows:
    """Whole-number vectors with few entries, one after another."""

    def __init__(self, first: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.first, self.terms, self.values = first, terms, values

    def dot(self, vector: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Products of the rows from ``start`` up to ``stop`` with one dense vector."""
        first = self.first[start:None if stop is None else stop + 1]
        entries = slice(first[0], first[-1])
        products = self.values[entries] * vector[self.terms[entries]]
        sums = np.concatenate((np.zeros(1, products.dtype), np.cumsum(products)))
        return sums[first[1:] - first[0]] - sums[first[:-1] - first[0]]

    def take(self, rows: np.ndarray) -> SparseRows:
        lengths = (self.first[1:] - self.first[:-1])[rows]
        first = np.concatenate(([0], np.cumsum(lengths)))
        at = np.arange(first[-1]) + np.repeat(self.first[rows] - first[:-1], lengths)
        return SparseRows(first, self.terms[at], self.values[at])


class BallTree:
    """Rows in an order in which every node of the tree is one range of them."""

    def __init__(self, rows: SparseRows, queries: SparseRows, n_terms: int):
        self.order = np.arange(len(rows.first) - 1)
        self.children: list[tuple[int, int] | None] = []
        self.ranges: list[tuple[int, int]] = []
        bounds: list[np.ndarray] = []
        lengths = np.sqrt(_squared_lengths(queries))
        squares = _squared_lengths(rows)
        waiting = [(0, len(self.order))]
        while waiting:
            start, stop = waiting.pop(0)
            part = self.order[start:stop]
            own = rows.take(part)
            centre = np.bincount(own.terms, own.values, n_terms) / max(len(part), 1)
            apart = _distances(own, squares[part], centre)
            # Both sums err by far less than one part in a billion of the lengths involved.
            reach = np.sqrt(apart.max(initial=0)) + 1e-6 * np.sqrt(squares[part].max(initial=0))
            near = queries.dot(centre)
            bounds.append(near + lengths * reach + 1e-9 * np.abs(near) + 1)
            self.ranges.append((start, stop))
            if stop - start > LEAF_ROWS:
                middle = (start + stop) // 2
                self.order[start:stop] = part[_nearer_first(own, squares[part], apart, n_terms)]
                known = len(self.ranges) + len(waiting)
                self.children.append((known, known + 1))
                waiting += [(start, middle), (middle, stop)]
            else:
                self.children.append(None)
        self.bounds = np.array(bounds)          # per node and query
        self.rows = rows.take(self.order)

    def leaves(self, query: int) -> Iterator[tuple[float, int, int]]:
        """Bound and rows of the leaves, from the highest bound down."""
        waiting = [(-self.bounds[0, query], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if self.children[node] is None:
                yield (-bound, *self.ranges[node])
            else:
                for child in self.children[node]:
                    heapq.heappush(waiting, (max(bound, -self.bounds[child, query]), child))


def _squared_lengths(rows: SparseRows) -> np.ndarray:
    """The squared length of every row."""
    values = rows.values.astype(float)
    return SparseRows(rows.first, np.zeros_like(rows.terms), values * values).dot(np.ones(1))


def _nearer_first(rows: SparseRows, squares: np.ndarray, apart: np.ndarray, n_terms: int
                  ) -> np.ndarray:
    """Order rows by how much nearer they are to one far row than to another, opposite one."""
    from_one = _distances(rows, squares, _dense(rows, int(apart.argmax()), n_terms))
    other = _dense(rows, int(from_one.argmax()), n_terms)
    return np.argsort(from_one - _distances(rows, squares, other), kind="stable")


def _distances(rows: SparseRows, squares: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distances of all rows from a dense point."""
    return np.maximum(squares - 2 * rows.dot(point) + point @ point, 0)


def _dense(rows: SparseRows, row: int, n_terms: int) -> np.ndarray:
    at = slice(rows.first[row], rows.first[row + 1])
    return np.bincount(rows.terms[at], rows.values[at], n_terms)


def _term_counts(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, SparseRows]:
    """Number of terms in each text, and how often each has the ``known`` ones, by their index."""
    words = split_words(texts)
    n_terms = np.diff(words.first)
    every = np.arange(len(words.begin))
    hashes = phrases(words).hashes(every, every + 1)
    at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
    text = np.repeat(np.arange(len(n_terms)), n_terms)[hit]
    cells, times = np.unique(text * max(len(known), 1) + at[hit], return_counts=True)
    first = np.searchsorted(cells, np.arange(len(n_terms) + 1) * max(len(known), 1))
    return n_terms, SparseRows(first, cells % max(len(known), 1), times)


def _corpus_counts(docs: DataFrame, known: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents that hold each known term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 2, np.int64)
        for batch in (s for b in batches for s in text_slices(b)):
            n_terms, counts = _term_counts(batch.column(0), known)
            total[:-2] += np.bincount(counts.terms, minlength=len(known))
            total[-2:] += np.count_nonzero(n_terms), n_terms.sum()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    counts = np.zeros(len(known) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(
            F.sum("n").alias("n")).collect():
        counts[row["term"]] = row["n"]
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def _impacts(n_terms: np.ndarray, counts: SparseRows, weights: np.ndarray, n_docs: int, n_all: int
             ) -> SparseRows:
    """What each term of a document adds to a score, for every time that a query has it."""
    share = 100 - 75 + 75 * n_terms.astype(np.int64) * n_docs // max(n_all, 1)
    length = np.repeat(share, np.diff(counts.first))
    part = 1_000_000_000 * counts.values // (1000 * counts.values + 8 * length)
    return SparseRows(counts.first, counts.terms, weights[counts.terms] * part)


def _joined(parts: list[SparseRows]) -> SparseRows:
    lengths = np.concatenate([np.diff(p.first) for p in parts])
    return SparseRows(np.concatenate(([0], np.cumsum(lengths))),
                      np.concatenate([p.terms for p in parts]),
                      np.concatenate([p.values for p in parts]))


def _search_tree(tree: BallTree, ids: list, queries: SparseRows, n_terms: int, best: list[list],
                 top: int) -> None:
    """Put better documents of a tree into ``best``: per query, (-score, id is null, id) in order."""
    for query, found in enumerate(best):
        wanted = np.zeros(n_terms, np.int64)
        at = slice(queries.first[query], queries.first[query + 1])
        wanted[queries.terms[at]] = queries.values[at]
        for bound, start, stop in tree.leaves(query):
            last = -found[-1][0] if len(found) == top else 1
            if bound < last:
                break
            scores = tree.rows.dot(wanted, start, stop)
            good = np.flatnonzero(scores >= last)
            if len(good):
                rows = tree.order[start + good].tolist()
                found += [(-score, ids[row] is None, ids[row])
                          for score, row in zip(scores[good].tolist(), rows)]
                found.sort(key=lambda f: f if f[2] is not None else f[:2])
                del found[top:]


def _search_block(docs: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    """``query`` (index into ``texts``), ``doc_id`` and ``score`` of each task's best documents."""
    words = split_words(pa.array(texts, pa.string()))
    every = np.arange(len(words.begin))
    known = np.unique(phrases(words).hashes(every, every + 1))
    _, queries = _term_counts(pa.array(texts, pa.string()), known)
    n_docs, n_all, holding = _corpus_counts(docs, known)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
                        for n in holding.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((known, queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, queries, weights = shared.value
        best: list[list] = [[] for _ in texts]
        ids, parts, kind = [], [], None

        def close() -> None:
            tree = BallTree(_joined(parts), queries, len(known))
            _search_tree(tree, ids, queries, len(known), best, top)
            ids.clear(), parts.clear()

        for batch in (s for b in batches for s in text_slices(b)):
            kind = batch.column(0).type
            n_terms, counts = _term_counts(batch.column(1), known)
            parts.append(_impacts(n_terms, counts, weights, n_docs, n_all))
            ids += batch.column(0).to_pylist()
            if sum(len(p.terms) for p in parts) >= TREE_ENTRIES:
                close()
        if parts:
            close()
        if kind is not None:
            rows = [(query, found[2], -found[0]) for query, b in enumerate(best) for found in b]
            query, doc_id, score = zip(*rows) if rows else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int32()), pa.array(doc_id, kind), pa.array(score, pa.int64())],
                ["query", "doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"query int, doc_id {kind}, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for every item.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; ASCII letters count
    as lower case. With N documents that have terms, L terms in all of them, n terms in a document, df
    documents that hold a term and tf of its occurrences in the document, a term adds
    ``w * (1000000000 * tf div (1000 * tf + 8 * m))`` for every time the item has it, where
    ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and ``m = 25 + 75 * n * N div L``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Equal scores go by ``doc_id``, a
    null one last. Null and empty texts have no terms and match nothing. Rows of ``items`` with the
    same id and text are one item; other texts of the same id are ranked for themselves. Repeated
    documents each count. Other columns are ignored.
    """
    asked = items.select("item_id", "text").distinct()
    n_blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    kinds = [items.schema["item_id"].dataType.simpleString(),
             docs.schema["doc_id"].dataType.simpleString()]
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = docs.sparkSession.createDataFrame(
        [], "item_id {}, rank int, doc_id {}, score long".format(*kinds))
    for number in range(n_blocks):
        rows = asked.where(block == number).collect()
        if not rows:
            continue
        names = docs.sparkSession.createDataFrame(
            [(i, row["item_id"]) for i, row in enumerate(rows)], f"query int, item_id {kinds[0]}")
        best = (_search_block(docs, [row["text"] for row in rows], top)
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
        found = found.unionByName(names.join(best, "query").drop("query"))
    return found
