"""Hard negatives against a search through all pairs."""

import math

import numpy as np
import pytest

from cartpulse.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def search(rows, anchors, n_pos=5, n_neg=10):
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], l) for i, v, l in rows
              if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, l in usable:
        if i % anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, w, m in usable if j != i)
        for s, j, _ in [x for x in scored if x[2] == l][:n_pos]:
            fit = [x for x in scored if x[2] != l and 30 * -s <= 100 * -x[0] <= 90 * -s][:n_neg]
            out += [(i, j, r, k, -s, -t) for r, (t, k, _) in enumerate(fit, 1)]
    return sorted(out)


def mined(spark, rows, every):
    found = H.hard_negatives(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA), f"vec_id % {every} = 0")
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("blocks", ["one", "many"])
def test_equals_a_search_through_all_pairs(spark, monkeypatch, blocks):
    if blocks == "many":
        for name, size in (("ROWS_PER_BLOCK", 50), ("ANCHORS_PER_BLOCK", 20), ("ROW_STRIP", 16), ("ANCHOR_STRIP", 7)):
            monkeypatch.setattr(H, name, size)
    random = np.random.default_rng(1)
    centres = random.normal(size=(4, 20)) + 0.3
    rows = [(i, (centres[i % 4] + random.normal(size=20)).round(1).tolist(), int(i % 4 if i % 9 else 3)) for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 3) for i in range(40)]  # copies: ties
    rows += [(400, None, 1), (401, rows[1][1], None), (402, [None] * 20, 1), (403, [math.nan] * 20, 1), (404, [math.inf] * 20, 1),
             (405, [], 1), (406, [0.5] * 3, 2), (407, [0.5] * 40, 2), (410, [-1.0] * 20, 7)]
    got = mined(spark, rows, 5)
    assert got == search(rows, 5) and len(got) > 1_000


def test_bounds_rule_out_distant_vectors():
    """Pairs whose segments are too far apart are never scored."""
    one, two = np.full((1, 32), 10.0), np.vstack([np.full((1, 32), 10.0), np.full((50, 32), -10.0)])
    (mean_a, dev_a), (mean_r, dev_r) = H.summaries(one)[0], H.summaries(two)[0]
    upper = mean_a @ mean_r.T + dev_a @ dev_r.T
    assert upper[0, 0] == pytest.approx(3_200) and (upper[0, 1:] < 0).all()


def test_empty_table(spark):
    assert mined(spark, [], 5) == []
