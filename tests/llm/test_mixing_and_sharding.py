import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartpulse.llm.mixing import mix_sources, mixed_documents
from cartpulse.llm.sharding import shard_by_bytes

from .conftest import SCHEMA, frame


def targets(sizes, weights=(5, 2, 1)):
    """Share out words step by step, as the mix defines it."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, result = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * rate >= 2 * sizes[s]}
        for s in full or open_:
            result[s] = 2 * sizes[s] if full else weight[s] * rate
        left -= sum(result[s] for s in full)
        open_ -= full or open_
    return result


def test_every_source_meets_its_target(spark, odd_texts):
    texts = odd_texts * 4
    source = [["b", "a", None, "é", "c"][i * i % 5] for i in range(len(texts))]
    docs = frame(spark, texts, source=source)
    mix = mix_sources(docs).cache()
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    sizes, taken = defaultdict(int), defaultdict(int)
    for s, n in zip(source, words):
        sizes[s] += n
    for r in mix.collect():
        assert r.size == words[r.doc_id] and 0 <= r.taken <= 2 * r.size
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets(sizes)[r.source])
        taken[r.source] += r.taken
    assert dict(taken) == {s: round(t) for s, t in targets(sizes).items()}
    # The documents of the mix hold exactly the words taken.
    counted = mixed_documents(mix, docs.columns).groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).alias("n"))
    assert {r.source: r.n for r in counted.collect()} == {s: n for s, n in taken.items() if n}


def test_shards_are_even_and_keep_groups(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 1000).alias("group"),
                                    (F.col("id") % 1000 * 7 % 331 + 1).alias("size"))
    for block in (100_000, 60):  # one block, and several that are joined
        placed = shard_by_bytes(rows, "group", "size", shards=8, block_nodes=block).collect()
        total, shard_of, slots = defaultdict(int), defaultdict(set), defaultdict(list)
        for r in placed:
            total[r.shard] += r.size
            shard_of[r.group].add(r.shard)
            slots[r.shard].append(r.slot)
        assert len(placed) == 3000 and len(total) == 8
        assert max(total.values()) - min(total.values()) <= 20
        assert all(len(s) == 1 for s in shard_of.values())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, group long, size long"), "group", "size").count() == 0
