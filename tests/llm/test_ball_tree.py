import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sunledger.llm import ball_tree
from sunledger.llm.ball_tree import BallTree, SparseRows, search


def terms(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def ranked_by_brute_force(docs, items, top=10):
    """Scores of every document for every item, by the formula as written."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_all = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in set(items):
        scores = []
        for doc_id, c in counts:
            m = 100 - 75 + 75 * c.total() * n_docs // n_all if n_all else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, rank, None if null else doc_id, -score)
                for rank, (score, null, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def expect_ranks(docs, items, **options):
    got = sorted((tuple(r) for r in search(docs, items, **options).select(
        "item_id", "rank", "doc_id", "score").collect()), key=str)
    want = ranked_by_brute_force([(r.doc_id, r.text) for r in docs.collect()],
                                 [(r.item_id, r.text) for r in items.collect()], **options)
    assert got == want
    return got


def test_ranks_equal_brute_force(spark, small, documents):
    assert expect_ranks(documents.repartition(3), spark.read.parquet(f"{small}/benchmark.parquet"))


def test_items_in_several_blocks(spark, small, documents, monkeypatch):
    monkeypatch.setattr(ball_tree, "BLOCK_CHARS", 20_000)
    expect_ranks(documents, spark.read.parquet(f"{small}/benchmark.parquet"), top=3)


def test_odd_rows(spark, odd_docs, make_docs):
    schema = "item_id long, text string, query int, score string"
    items = spark.createDataFrame(
        [(1, "one", 5, "x"), (1, "one", 6, None), (1, "many WORDS", 0, ""), (2, None, 0, ""),
         (3, "", 0, ""), (None, "another one one", 0, ""), (5, "ünïcödé k K", 0, "")], schema)
    assert expect_ranks(odd_docs.selectExpr("*", "1 AS query", "2 AS rank"), items)
    assert search(make_docs(), items).count() == 0
    assert search(odd_docs, items.limit(0)).count() == 0
    copies = make_docs(*((i, "one of many copies" if i < 500 else "other") for i in range(1000)))
    assert sorted(r[2] for r in expect_ranks(copies, items.where("text = 'one'"))) == [*range(10)]


@pytest.mark.parametrize("seed", range(5))
def test_no_score_passes_a_bound(seed):
    # Made-up sparse rows of very different lengths, some of them alike.
    rnd = np.random.default_rng(seed)

    def rows(count, most):
        cells = (rnd.random((count, 50)) < 0.2) * rnd.integers(1, most, (count, 50))
        cells[count // 2:] = cells[count // 2]
        at = np.nonzero(cells)
        return SparseRows(np.searchsorted(at[0], np.arange(count + 1)), at[1], cells[at]), cells

    (docs, dense), (queries, asked) = rows(700, 10 ** (3 + seed * 2)), rows(9, 4)
    tree = BallTree(docs, queries, 50)
    for query in range(9):
        seen, before = [], math.inf
        for bound, start, stop in tree.leaves(query):
            assert bound <= before
            before = bound
            scores = tree.rows.dot(asked[query], start, stop)
            assert (scores == dense[tree.order[start:stop]] @ asked[query]).all()
            assert scores.max() <= bound
            seen += range(start, stop)
        assert sorted(seen) == list(range(700))
