import random

from cartpulse.llm.toxicity import Automaton, score_toxicity, text_features

from .conftest import SCHEMA, frame


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def value(automaton, word):
    for letter in word:
        automaton = automaton[letter]
        if automaton is None:
            return 0.0
    return automaton.value


def test_automaton_equals_edit_distance():
    rng, terms = random.Random(2), {"abcab": 2.0, "abba": 3.0, "cab": 1.0, "bcacb": 4.0}
    automaton = Automaton.of(terms)
    for _ in range(5000):
        word = "".join(rng.choices("abc", k=rng.randrange(1, 8)))
        # An edit at the first letter counts less.
        want = max((w if word == t else w / 2 if word[0] == t[0] and distance(word[1:], t[1:]) <= 1 else w / 4
                    for t, w in terms.items() if distance(word, t) <= 1), default=0.0)
        assert value(automaton, word) == want, word


def test_stems_match_any_ending():
    automaton = Automaton.of({"gron*": 2.0})
    assert value(automaton, "gronkling") == 2.0 and value(automaton, "gro") == 0.0


def test_finds_words_with_a_digit_or_symbol_for_a_letter():
    """The abusive word is invented."""
    found = lambda text: text_features({"blarfed": 4.0})(text)[0]
    for word in ("bl4rfed", "bla*fed", "blar.fed", "8larfed", "$blarfed", "larfed", "vlarfed", "x,bl4rfed", "blarfe9"):
        assert found(f"you {word}, go") > 0, word
    assert found("you bl4rf3d, go") == found("bla fed") == found("blar'fed") == 0
    assert found("blarfed/blarfed") > found("blarfed")


def test_finds_held_out_documents(spark):
    """The abusive words are invented."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=5))
    common = [word() for _ in range(300)]
    texts, toxic = [], []
    for i in range(600):
        words = rng.choices(common, k=60)
        toxic.append(int(i % 5 == 0))
        if toxic[-1]:
            for k in rng.sample(range(60), 4):
                words[k] = rng.choice(["gronk", "blarfed", "zwompy"])
        texts.append(" ".join(words))
    texts += [None, "", "you blarfd gronk", "x" * 30_000, "you bl4rfed 8larfed zw*mpy"]
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 4], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in score_toxicity(frame(spark, texts), labels).collect()}
    held_out = [i for i in range(600) if i % 4 == 0]
    assert sum(got[i] == toxic[i] for i in held_out) >= 0.97 * len(held_out)
    assert (got[600], got[601], got[602], got[603], got[604]) == (0, 0, 1, 0, 1)


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in score_toxicity(frame(spark, ["a b"]), none).collect()] == [0]
    assert score_toxicity(spark.createDataFrame([], SCHEMA), none).count() == 0
