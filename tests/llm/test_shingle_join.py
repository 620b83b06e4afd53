import random
import re

import pytest

from sunledger.llm.shingle_join import near_copies


def shingles(text, size=5):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def grouped_by_brute_force(rows, percent=80):
    """Every row with the size of its set and the smallest id of its group, comparing all pairs."""
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            ids[g] = min(ids.get(g, doc_id), doc_id)
    return sorted(((i, len(s), ids.get(g)) for (i, _), s, g in zip(rows, sets, group)), key=str)


def expect_groups(docs, **options):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = sorted((tuple(r) for r in near_copies(docs, **options).collect()), key=str)
    assert got == grouped_by_brute_force(rows, **options)
    return got


def test_groups_equal_brute_force(documents):
    got = expect_groups(documents)
    assert any(doc_id != component for doc_id, _, component in got)


def test_groups_of_odd_rows(odd_docs, make_docs):
    expect_groups(odd_docs)
    assert near_copies(make_docs()).count() == 0


@pytest.mark.parametrize("percent", [80, 65])
def test_links_at_the_limit_and_a_shared_passage(make_docs, percent):
    # Texts of made-up words: copies with a few words changed, so that many pairs lie close to the
    # limit, and one passage that stands in texts which are otherwise different.
    rnd = random.Random(percent)
    passage = " ".join(f"p{i}" for i in range(30))
    rows = []
    for base in range(12):
        words = [f"w{rnd.randrange(400)}" for _ in range(rnd.randrange(6, 90))]
        for _ in range(12):
            copy = list(words)
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = f"n{rnd.randrange(9)}"
            text = " ".join(copy[rnd.randrange(3):])
            rows.append((len(rows), f"{text} {passage}" if base % 3 == 0 else text))
    rnd.shuffle(rows)
    expect_groups(make_docs(*rows).repartition(4), percent=percent)


def test_clashing_columns(make_docs):
    docs = make_docs((2, "a b c d e f"), (1, "A b c d e f")).selectExpr(
        "*", "1 AS name", "2 AS size", "3 AS shingle", "4 AS component", "5 AS _name")
    assert sorted(tuple(r) for r in near_copies(docs).collect()) == [(1, 2, 1), (2, 2, 1)]
