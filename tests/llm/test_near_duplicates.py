import random

from sunledger.llm.components import connected_components
from sunledger.llm.simhash import close_pairs, fingerprint, keep_first_of_group, near_duplicates


def grouped_by_brute_force(rows):
    """Smallest id of every row's group, comparing all fingerprints with each other."""
    prints = [fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            ids[g] = min(ids.get(g, doc_id), doc_id)
    return [ids.get(g) for g in group]


def expect_groups(docs):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    want = sorted(((i, f"{fingerprint(t):016x}", g) for (i, t), g in
                   zip(rows, grouped_by_brute_force(rows))), key=str)
    got = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str)
    assert got == want


def test_groups_equal_brute_force(documents):
    expect_groups(documents)


def test_groups_of_odd_rows(odd_docs, make_docs):
    expect_groups(odd_docs)
    assert near_duplicates(make_docs()).count() == 0


def test_every_close_pair_is_found(spark):
    # Random fingerprints, each with copies that have one to four bits turned.
    rnd = random.Random(3)
    values = set()
    for _ in range(60):
        value = rnd.getrandbits(64)
        values.add(value)
        for bits in range(1, 5):
            turned = value
            for b in rnd.sample(range(64), bits):
                turned ^= 1 << b
            values.add(turned)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = {tuple(r) for r in close_pairs(
        spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    want = {(a, b) for a in signed for b in signed
            if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert got == want


def test_a_long_chain_is_one_component(spark):
    rnd = random.Random(5)
    names = rnd.sample(range(10_000), 200)
    links = list(zip(names, names[1:])) + [(20_000, 20_001), (5, 5)]
    got = {r.id: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    want = {n: min(names) for n in names if n != min(names)} | {20_001: 20_000}
    assert got == want


def test_one_row_of_each_group_stays(odd_docs):
    kept = keep_first_of_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id, (r.text or "")[:7]) for r in kept.collect()) == [
        (-7, "Ünïcödé"), (1, ""), (4, "another"), (4, "one"), (9, "many wo")]
