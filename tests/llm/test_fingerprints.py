"""Fingerprints against the exact sets of shingles."""

import random

import pytest
from pyspark.sql import functions as F

from cartpulse.llm.fingerprints import containment, likeness, merged, with_fingerprint
from tests.llm.conftest import frame


def words(seed, n):
    return [f"w{random.Random(seed).random()}"] + [f"{seed}-{i}" for i in range(n - 1)]


def shingle_set(text):
    w = text.split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def compared(spark, pairs):
    a, b = (with_fingerprint(frame(spark, [p[k] for p in pairs]).select("doc_id", "text"), f"f{k}") for k in (0, 1))
    f0, f1 = F.col("f0"), F.col("f1")
    rows = a.join(b.drop("text"), "doc_id").select("doc_id", likeness(f0, f1).alias("alike"), containment(f0, f1).alias("inside"))
    return [(r.alike, r.inside) for r in rows.orderBy("doc_id").collect()]


def test_estimates_are_near_the_exact_values(spark):
    pairs = []
    for seed in range(60):
        one, two = words(seed, 400), words(seed + 1000, 4_000)
        pairs.append((" ".join(one), " ".join(one[:200] + two[:200])))       # half in common
        pairs.append((" ".join(one), " ".join(two[:1000] + one + two[1000:])))  # a short text within a long one
    alike, inside = [], []
    for (x, y), (a, c) in zip(pairs, compared(spark, pairs)):
        sx, sy = shingle_set(x), shingle_set(y)
        alike.append(abs(a - len(sx & sy) / len(sx | sy)))
        inside.append(abs(c - len(sx & sy) / len(sx)))
    assert sum(alike) / len(alike) < 0.06 and max(alike) < 0.3
    assert sum(inside) / len(inside) < 0.06 and max(inside) < 0.35


def test_short_texts_are_compared_exactly(spark):
    one = " ".join(words(1, 12))
    (same, _), (part, _), (none, _), (blank, _), (mixed, _) = compared(spark, [
        (one, one), (one, " ".join(one.split()[:8])), ("a b", "a c"), (None, " \n"), ("", "a")])
    assert (same, part, none, blank, mixed) == (1.0, 0.5, 0.0, 1.0, 0.0)


def test_merging_equals_the_fingerprint_of_both(spark):
    """Joined by a word of their own, two texts have few new shingles."""
    texts = [" ".join(words(s, n)) for s, n in ((1, 3), (2, 30), (3, 2_000), (3, 2_000))]
    f = {r.doc_id: r.fingerprint for r in with_fingerprint(frame(spark, texts)).collect()}
    assert f[2] == f[3] == sorted(set(f[2]))
    pairs = spark.createDataFrame([(f[0], f[1]), (f[1], f[2]), (f[2], f[3])], "a array<long>, b array<long>")
    got = [r.m for r in pairs.select(merged(F.col("a"), F.col("b")).alias("m")).collect()]
    assert got[0] == sorted({*f[0], *f[1]})[:max(16, sum(h < 1 << 29 for h in {*f[0], *f[1]}))]
    assert set(f[2]) <= set(got[1]) and got[2] == f[2]


@pytest.mark.parametrize("name", ["fingerprint", "source", "word_hashes"])
def test_odd_rows(spark, odd_texts, name):
    docs = frame(spark, odd_texts).withColumn("word_hashes", F.lit("clash"))
    rows = {r.doc_id: r for r in with_fingerprint(docs.union(docs), name).collect()}
    assert len(rows) == len(odd_texts) and rows[0][name] == rows[11][name] != rows[9][name]
    assert rows[3][name] == rows[4][name] == rows[5][name] == []
    assert rows[0]["lang"] == "en"
    assert with_fingerprint(docs.limit(0), name).count() == 0
