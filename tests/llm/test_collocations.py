import random
import re
from collections import Counter

from sunledger.llm import collocations as C


def counted(rows):
    """Counts of all phrases of 1 to 5 words per language, and the number of words."""
    times, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", low):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            times.update((lang, *words[i:i + k]) for k in range(1, 6)
                         for i in range(len(words) - k + 1))
    return times, n


def ranked(rows, min_count, top):
    times, n = counted(rows)
    found = {p: a for p, a in times.items() if len(p) > 2 and a >= min_count}
    inside = Counter()
    for (lang, *words), a in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inner = (lang, *words[i:i + k])
                inside[inner] = max(inside[inner], a)
    out = {}
    for (lang, *words), a in found.items():
        if inside[lang, *words] >= a:
            continue
        score, _, left, right = min(
            (1000 * a * n[lang] // (times[lang, *words[:k]] * times[lang, *words[k:]]), k,
             times[lang, *words[:k]], times[lang, *words[k:]]) for k in range(1, len(words)))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, p.decode(), -a, left, right, n[lang], -score)
            for lang, rows in out.items()
            for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}


def made_up_rows():
    rnd = random.Random(4)
    words = ["a", "b", "Cat", "dög", "\U0001F600x", "e1", "ſ", "İ"]
    rows = [(rnd.choice(["en", "de", None]), "".join(
        rnd.choice(words) + rnd.choice([" ", " ", "  ", "\t", ", ", "\n", ". "])
        for _ in range(rnd.randrange(60)))) for _ in range(150)]
    fixed = "once upon a time there"
    return [*rows, *[("en", fixed)] * 40, ("en", "upon a time"), ("en", None), ("fr", ""),
            (None, " \t\n"), ("und", "a b " * 2000)]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for min_count, top in ((20, 15), (3, 2000)):
        got = [tuple(r) for r in C.collocations(docs, min_count, top).collect()]
        assert len(got) == len(set(got)) and set(got) == ranked(rows, min_count, top)


def test_equals_brute_force_on_documents(documents):
    rows = [(r.lang, r.text) for r in documents.select("lang", "text").collect()]
    got = {tuple(r) for r in C.collocations(documents).collect()}
    assert got and got == ranked(rows, 100, 2000)


def test_empty_table_and_clashing_columns(spark):
    schema = "lang string, text string, shard string, phrase int, size int"
    assert C.collocations(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([("en", "x y", None, 1, 2)] * 3, schema)
    assert [r.phrase for r in C.collocations(docs, 2).collect()] == ["x y"]


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, left, right = 987_654_321_987, 123_456_789_012_345, 987_654_321_988, 5_000_000_000_001
    row = spark.range(1).selectExpr(f"{n} n", f"{a} a", f"{left} l", f"{right} r").select(
        C._score("n", "a", "l", "r")).first()
    assert row[0] == 1000 * a * n // (left * right)
