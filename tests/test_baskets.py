"""Frequent itemsets equal a brute-force level-wise count."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartpulse.plans import baskets as B
from cartpulse.sources.tables import read_table


def brute_itemsets(rows, share=0.01):
    baskets = {}
    for order, product in rows:
        if product is not None:
            baskets.setdefault(order, set()).add(product)
    n = len(baskets)
    min_count = -(-n // 100) if share == 0.01 else None
    counts = Counter(p for b in baskets.values() for p in b)
    level = {(p,): v for p, v in counts.items() if v >= min_count}
    found, k = dict(level), 1
    while level:
        members = {p for s in level for p in s}
        cand = Counter()
        for b in baskets.values():
            for comb in itertools.combinations(sorted(p for p in b if p in members), k + 1):
                if all(tuple(x for x in comb if x != drop) in level for drop in comb):
                    cand[comb] += 1
        level = {s: v for s, v in cand.items() if v >= min_count}
        found.update(level)
        k += 1
    return found, n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_frequent_itemsets_match_brute_force(spark, request, which):
    data = request.getfixturevalue(which)
    units = read_table(spark, data, "order_units")
    want, n = brute_itemsets([(r.order_id, r.product_id) for r in units.select("order_id", "product_id").collect()])
    got = {tuple(r.items): (r.size, r.support, r.frequency) for r in B.frequent_itemsets_of(units).collect()}
    assert {k: v[1] for k, v in got.items()} == want
    assert all(v[0] == len(k) and abs(v[2] - v[1] / n) < 1e-12 for k, v in got.items())


def test_pairs_on_made_up_baskets(spark):
    # made-up order lines with a repeated line and a line without a product
    rows = [("o1", "a"), ("o1", "b"), ("o1", "c"), ("o2", "a"), ("o2", "b"), ("o3", "a"), ("o3", None),
            ("o3", "a"), ("o4", "c")]
    units = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {(r.product_a, r.product_b): (r.support, r.lift) for r in B.top_pairs(units, n=2).collect()}
    # four baskets; a in 3, b in 2, c in 2; ties by ids
    assert got == {("a", "b"): (2, 2 * 4 / (3 * 2)), ("a", "c"): (1, 1 * 4 / (3 * 2))}
    assert B.top_pairs(units.where(F.col("order_id") == "o4")).count() == 0
