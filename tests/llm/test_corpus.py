"""Scores, mixes, orders, fingerprints and files made from whole corpora."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sunledger.llm import (
    contamination,
    mixing,
    multiset_hash,
    sharding,
    simhash,
    token_records,
    toxicity,
)
from sunledger.llm.jobs import tokenizer_path


def test_toxicity_on_held_out_labels(spark, small):
    folder = os.path.join(os.path.dirname(small), "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    unseen = docs.join(labels, "doc_id").where(toxicity.held_out())
    rows = toxicity.score_toxicity(unseen, toxicity.train(docs, labels)).select(
        "toxic", "score").toPandas()
    toxic, fine = rows[rows.toxic == 1].score, rows[rows.toxic == 0].score
    assert np.mean([(t > fine).mean() for t in toxic]) > 0.88
    assert (toxic >= toxicity.THRESHOLD).mean() > 0.5
    assert (fine >= toxicity.THRESHOLD).mean() < 0.03


def test_most_telling_word_counts_at_both_ends_of_a_window():
    rng = np.random.default_rng(3)          # words and texts are made up for the test
    words = ["".join(rng.choice(list("aeioulmnrst"), 6)) for _ in range(2000)]
    texts = [" ".join(rng.choice(words, 80)) for _ in range(400)]
    samples = [(i % 4 == 0, toxicity.windows(f"{t} dolts {t}" if i % 4 == 0 else t))
               for i, t in enumerate(texts)]
    model = toxicity.fit_model(samples)
    for text in ("dolts {}", "{} dolts"):
        parts = toxicity.windows(text.format(" ".join(words[:7])))
        assert toxicity.figures(parts, model)[0] > 0


def test_toxicity_without_anything_to_learn(odd_docs, spark):
    labels = spark.createDataFrame([(4, 1, None), (None, 0, 1)],
                                   "doc_id long, quality int, toxic int")
    with pytest.warns(UserWarning, match="too few labels"):
        kept = toxicity.drop_toxic(odd_docs, labels)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()


def test_poisson_steps_equal_the_formula(spark):
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(2.5)).alias("s")).first().s
    chance = np.exp(-2.5) * np.cumprod([1.0, *(2.5 / np.arange(1, len(steps)))])
    assert np.allclose(steps, np.cumsum(chance)) and steps[-1] > 1 - 1e-12


def test_mix_reaches_its_weights(make_docs):
    docs = make_docs(*((i, "x" * 99, "abc"[i % 10 > 0]) for i in range(20_000)))
    mixed = mixing.mix_sources(docs, {"a": 3, "b": 1}).groupBy("source").count().collect()
    counts = {r["source"]: r["count"] for r in mixed}
    assert counts["a"] == pytest.approx(15_000, rel=0.03)
    assert counts["b"] == pytest.approx(5_000, rel=0.05)


@pytest.mark.parametrize("rate", [0.0, 300.0, 1000.0, 3e6])
def test_poisson_steps_have_the_right_mean_and_spread(spark, rate):
    row = spark.range(1).select(mixing.lowest_count(F.lit(rate)).alias("lowest"),
                                mixing.poisson_steps(F.lit(rate)).alias("steps")).first()
    chance = np.diff(row.steps, prepend=0.0)
    off = row.lowest + np.arange(len(chance)) - rate
    assert (chance * off).sum() == pytest.approx(0, abs=1e-6 * rate + 1e-9)
    assert (chance * off ** 2).sum() == pytest.approx(rate, rel=1e-6)


def test_mix_repeats_small_sources_at_high_rates(make_docs):
    docs = make_docs(*((i, "x" * 99, "small") for i in range(50)), (99, "y" * 9_999_999, "large"))
    mixed = mixing.mix_sources(docs).where("source = 'small'")
    counts = [r["count"] for r in mixed.groupBy("doc_id").count().collect()]
    assert len(counts) == 50 and len(set(counts)) > 10
    assert np.mean(counts) == pytest.approx(1001, rel=0.02)
    assert mixed.select("doc_id", "copy").distinct().count() == sum(counts)


def test_mix_is_reproducible_and_takes_odd_rows(odd_docs, make_docs):
    first, again = (sorted(map(str, mixing.mix_sources(odd_docs, seed=4).collect()))
                    for _ in range(2))
    assert first == again
    assert mixing.mix_sources(make_docs()).count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 7, 12, 100, 1001])
def test_permutation_hits_every_place_once(spark, count):
    places = sharding.permuted(spark.range(count), "id", count, 5, "place").toPandas().place
    assert sorted(places) == list(range(count))


def test_shards_are_even_and_slots_without_gaps(documents, odd_docs, make_docs):
    for docs in (documents, odd_docs):
        rows = sharding.shard(docs).toPandas()
        assert len(rows) == docs.count()
        slots = rows.groupby("shard").slot.apply(sorted)
        assert all(s == list(range(len(s))) for s in slots)
        sizes = [len(s) for s in slots] + [0] * (16 - len(slots))
        assert max(sizes) - min(sizes) <= 1
    assert sharding.shard(make_docs()).count() == 0


def test_next_documents_and_edited_texts(documents):
    texts = [r.text for r in documents.orderBy(F.desc("doc_id")).collect()]
    rows = multiset_hash.fingerprint_documents(documents).toPandas().sort_values(
        "doc_id", ascending=False)
    after = texts[1:] + texts[:1]
    edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, after)]
    import hashlib
    assert list(rows.edited_sha256) == [hashlib.sha256(e.encode()).hexdigest() for e in edited]
    assert (rows.near_edited > rows.near_next).mean() > 0.9


def test_fingerprints_ignore_order_and_tell_equal_texts(make_docs, odd_docs):
    rows = {r.doc_id: r for r in multiset_hash.fingerprint_documents(make_docs(
        (1, "One thing. Another thing."), (2, "Another thing.\nOne thing."), (3, "One thing."))
    ).collect()}
    assert rows[1].fingerprint == rows[2].fingerprint != rows[3].fingerprint
    assert rows[2].near_next == 1.0
    assert multiset_hash.fingerprint_documents(odd_docs).count() == odd_docs.count()
    assert multiset_hash.fingerprint_documents(make_docs()).count() == 0


def test_likeness_of_texts_with_very_many_sentences(make_docs):
    docs = make_docs((2, " ".join(f"{i}." for i in range(140_000))),
                     (1, " ".join(f"{i}." for i in range(70_000, 210_000))))
    near = docs.select("doc_id", multiset_hash.fingerprint(F.col("text")).alias("print")).collect()
    prints = docs.sparkSession.createDataFrame([(near[0].print, near[1].print)],
                                               "a array<long>, b array<long>")
    assert prints.select(multiset_hash.likeness(F.col("a"), F.col("b"))).first()[0] == pytest.approx(
        0.5, abs=0.3)


def test_token_records_equal_the_tokenizer(documents, odd_docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    for name, docs in (("plain", documents), ("odd", odd_docs)):
        rows = token_records.encode_documents(docs, str(tmp_path / name), tokenizer_path()).collect()
        want = []
        for r in docs.collect():
            ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4")
            want.append((r.doc_id, len(ids), zlib.crc32(ids)))
        assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows), key=str) == sorted(
            want, key=str)
        start = 0
        for r in sorted(rows, key=lambda r: r.start):
            assert r.start == start
            start += r.n_tokens


@pytest.mark.parametrize("text", [
    "it's IT'S don't.", "a\tb\x1cc d", "<|endoftext|> x<|ENDOFTEXT|>y.", "é ́a ΑΣ ΑΣ. İx K",
    "１2 12.5, a1. ...", "", " ", "'s."])
def test_word_cache_equals_the_tokenizer(text):
    cache = token_records.WordCache(tokenizer_path())
    ids = np.frombuffer(cache.encode(text), cache.dtype).tolist()
    assert ids == cache.tokenizer.encode(text, add_special_tokens=False).ids


def test_a_damaged_record_is_noticed():
    record = bytearray(token_records.frame(b"some body"))
    assert bytes(token_records.unframe(record)) == b"some body"
    for place in (0, 9, 15, len(record) - 1):
        damaged = record.copy()
        damaged[place] ^= 1
        with pytest.raises(ValueError):
            token_records.unframe(damaged)


def test_pipeline(spark, small):
    assert corpus_pipeline.run(spark, small).count() > 0


def test_filters_take_columns_of_any_name(make_docs, spark):
    # Names that exported tables often have, and those of the operators' own helper columns.
    names = ("_id", "_key", "_source", "copy", "_doc", "fingerprint", "group", "window", "score")
    text = "one two three four five six seven eight nine ten"
    docs = make_docs((1, text), (2, text), (3, "something else")).selectExpr(
        "*", *(f"doc_id AS `{name}`" for name in names))
    items = spark.createDataFrame([(1, "something else")], "item_id long, text string")
    for kept, ids in ((simhash.keep_first_of_group(docs), {1, 3}),
                      (contamination.drop_contaminated(docs, items), {1, 2}),
                      (mixing.mix_sources(docs, epochs=50, number=None), {1, 2, 3})):
        rows = kept.collect()
        assert kept.columns == docs.columns and {r.doc_id for r in rows} == ids
        assert all(r[name] == r.doc_id for r in rows for name in names)
        empty = docs.limit(0)
    assert simhash.keep_first_of_group(empty).count() == 0
    assert contamination.drop_contaminated(empty, items).count() == 0
