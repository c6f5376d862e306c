import random
import re

import numpy as np

from cartpulse.llm.near_duplicates import join_roots, least_matches, near_duplicates, pruning_steps, without_near_duplicates

from .conftest import SCHEMA, frame


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}


def brute_force(texts):
    sets, links = [shingle_set(t) for t in texts], [0] * len(texts)
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            same = (texts[a] or "") == (texts[b] or "")
            if same or sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return [(r, n) for r, n in zip(root, links)]


def test_equals_comparing_all_pairs(spark, odd_texts):
    rng = random.Random(3)
    texts = list(odd_texts)
    for _ in range(30):  # groups of texts from clearly alike to clearly different
        base = [rng.choice("abcdefgh") + str(rng.randrange(500)) for _ in range(rng.randrange(4, 150))]
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_large_group_is_compared_in_blocks(spark):
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join([*base, f"end{i}"]) for i in range(1300)]
    rows = near_duplicates(frame(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in rows} == {(0, 1299)}
    assert sum(r.kept for r in rows) == 1


def test_links_among_many_texts_with_shared_passages(spark):
    """Two texts of each theme share nine passages of ten; 1000 others hold seven
    each and are like no other text."""
    rng, texts = random.Random(5), []
    passage = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(20))
    for _ in range(4):
        common = [passage() for _ in range(10)]
        for held in [range(9), range(9), *(rng.sample(range(10), 7) for _ in range(1000))]:
            texts.append(" ".join(c if k in held else passage() for k, c in enumerate(common)))
    links = {r.doc_id: r.n_links for r in near_duplicates(frame(spark, texts)).collect()}
    assert [i for i, n in links.items() if n] == [i for i in links if i % 1002 < 2]


def test_joined_roots_equal_comparing_all_pairs():
    rng = np.random.default_rng(2)
    kinds = rng.integers(0, 256, (40, 160), dtype=np.uint8)
    kind = rng.integers(0, 40, 500)
    roots = np.where(kind == 0, np.argmax(kind == 0), np.arange(500))  # one large group is connected already
    one, two = np.arange(300), np.arange(300, 500)
    pairs = [join_roots(roots, kinds[kind], *sides, pruning_steps()) for sides in ((one, one), (one, two), (two, two))]
    label = np.arange(500)
    for a, b in ((a, b) for ends in pairs for a, b in zip(*ends)):
        label[label == label[a]] = label[b]
    label = label[roots]
    assert all((label[i] == label[j]) == (kind[i] == kind[j]) for i in range(500) for j in range(i))
    assert sum(len(a) for a, _ in pairs) < 3 * 500


def test_pruning_keeps_pairs_at_the_threshold():
    rng = np.random.default_rng(1)
    for seen in (32, 96, 160):
        matches = rng.binomial(seen, 0.8, 100_000)
        assert (matches < least_matches(seen)).mean() < 1e-3
        assert least_matches(seen) > 0.4 * seen


def test_empty_table(spark):
    assert without_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
