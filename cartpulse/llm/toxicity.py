"""Score texts for toxicity by the abusive words in them.

A lexicon of abusive words and word stems is learned from labelled documents.
It is stored as a trie, and a Levenshtein automaton runs over the trie, so
that words with one misspelled letter are found too, also if a digit or symbol
stands in for it.  The words around a hit
tell abuse, which comes in clusters, from quotation.  A logistic model turns
what was found in a text into a score.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import KEY_BITS, order_key, read_documents, settle, text_of

# A text at or above this score is toxic.
THRESHOLD = 0.3

# At most about so many labelled documents are read to learn.
FIT_ROWS = 20_000

STEM_CHARS = range(4, 8)
WINDOW_WORDS = 12
QUOTE_CHARS = 40
LETTERS = r"[^\W\d_]+"
# A digit or symbol, the letters after it and those before it, if any.  An
# apostrophe is part of correct words.
DISGUISED = r"(?<![^\W\d_])(?=([^\W\d_]*+(?:[^\w\s'’]|[\d_])[^\W\d_]++))"
CACHED_WORDS, CACHED_CHARS = 100_000, 50


class Automaton(dict):
    """The words within one edit of a lexicon, one state per object.

    A state maps a letter to the next state, which is made when first needed;
    ``None`` means that no term can match any more.  ``value`` is the weight of
    the best term that matches here.  Terms that end in ``*`` are stems and
    match any continuation.  An edit halves the weight, one at the first letter
    quarters it, since it often leads to another correct word.
    """

    FACTORS = {0: 1.0, 1: 0.5, 3: 0.25}

    def __init__(self, places: frozenset, trie: list, known: dict) -> None:
        """places: (node of the trie, state), where state is 0 before an edit, 1 after
        one, 3 after one at the first letter and 2 past a stem; trie: (children,
        weight, stem weight) by node."""
        self.places, self.trie, self.known = places, trie, known
        self.value = max((trie[n][2] if e == 2 else trie[n][1] * self.FACTORS[e] for n, e in places), default=0.0)
        # The last letter may be left out.
        self.value = max([self.value, *(trie[c][1] / 2 for n, e in places if n and e == 0 for c in trie[n][0].values())])

    def __missing__(self, letter: str) -> Automaton | None:
        places = set()
        for node, edits in self.places:
            if edits == 2:  # past a stem
                places.add((node, 2))
                continue
            children = self.trie[node][0]
            if letter in children:
                places.add((children[letter], edits))
            if edits == 0:
                edited = 1 if node else 3
                places.add((node, edited))  # a letter too many
                for child in children.values():
                    places.add((child, edited))  # a wrong letter
                    if letter in self.trie[child][0]:
                        places.add((self.trie[child][0][letter], edited))  # a letter left out
        places |= {(n, 2) for n, e in places if e == 0 and self.trie[n][2]}
        key = frozenset(places)
        if key and key not in self.known:
            self.known[key] = Automaton(key, self.trie, self.known)
        self[letter] = found = self.known.get(key)
        return found

    @classmethod
    def of(cls, lexicon: dict[str, float]) -> Automaton:
        trie = [[{}, 0.0, 0.0]]
        for term, weight in lexicon.items():
            node = 0
            for letter in term.rstrip("*"):
                if letter not in trie[node][0]:
                    trie[node][0][letter] = len(trie)
                    trie.append([{}, 0.0, 0.0])
                node = trie[node][0][letter]
            trie[node][2 if term.endswith("*") else 1] = weight
        return cls(frozenset([(0, 0)]), trie, {})


def text_features(lexicon: dict[str, float]) -> Callable[[str], list[float]]:
    """A function from a text to what it shows of the lexicon."""
    start, letters, disguised = Automaton.of(lexicon), re.compile(LETTERS), re.compile(DISGUISED)
    quotes = re.compile("[\"“”„«»]")

    def look_up(word: str) -> float:
        state = start
        for letter in word:
            state = state[letter]
            if state is None:
                return 0.0
        return state.value

    cached = lru_cache(CACHED_WORDS)(look_up)
    value_of = lambda word: cached(word) if len(word) <= CACHED_CHARS else look_up(word)

    def features(text: str) -> list[float]:
        text = text.lower()
        words = letters.findall(text)
        found = {i: value for i, word in enumerate(words) if (value := value_of(word))}
        covert = [(m.start(), value) for m in disguised.finditer(text) if (value := value_of(m[1]))]
        total = spread = most = 0.0
        if found or covert:
            spans = [m.span() for m in letters.finditer(text)]
            for at, value in covert:
                i = bisect_left(spans, (at, 0))
                found[i] = max(value, found.get(i, 0.0))
            hits = sorted(found.items())
            first, near = 0, 0.0
            for k, (i, value) in enumerate(hits):
                s, e = spans[i]
                if quotes.search(text, max(0, s - QUOTE_CHARS), s) and quotes.search(text, e, e + QUOTE_CHARS):
                    value = value / 2
                    hits[k] = (i, value)
                near += value
                while hits[first][0] <= i - WINDOW_WORDS:
                    near -= hits[first][1]
                    first += 1
                total, most = total + value, max(most, near)
            spread = 100 * total / len(words)
        return [math.log1p(total), math.log1p(spread), math.log1p(most), math.log1p(len(words)), float(bool(found))]

    return features


def count_terms(sample: DataFrame) -> DataFrame:
    """Count, for every word and stem, the documents of ``sample`` (fold, toxic,
    text) that hold it: term and n<fold><toxic>."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for fold, toxic, text in batch.itertuples(index=False):
                words = set(re.findall(LETTERS, text.lower()))
                terms = words | {w[:n] + "*" for w in words for n in STEM_CHARS if len(w) >= n}
                counts.update((t, 2 * fold + toxic) for t in terms)
        if counts:
            terms, cells = zip(*counts)
            yield pd.DataFrame({"term": terms, "cell": cells, "n": list(counts.values())})

    counted = sample.select("fold", "toxic", "text").mapInPandas(count, "term string, cell int, n long")
    return counted.groupBy("term").agg(*[F.sum(F.when(F.col("cell") == c, F.col("n")).otherwise(0)).alias(f"n{c // 2}{c % 2}")
                                         for c in range(4)])


def term_weights(terms: pd.DataFrame, sizes: dict[str, int], folds: tuple[int, ...]) -> dict[str, float]:
    """Lower confidence bounds of the log odds of a toxic document given each
    term, for terms that speak clearly in these folds."""
    toxic, clean = (sum(terms[f"n{f}{y}"] for f in folds) for y in (1, 0))
    all_toxic, all_clean = (sum(sizes[f"n{f}{y}"] for f in folds) for y in (1, 0))
    odds = np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((clean + 0.5) / (all_clean + 1))
    sure = odds - 2 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    clear = (toxic >= 3) & (sure >= 1.2)
    return dict(zip(terms["term"][clear], sure[clear]))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic model (the last is the intercept), by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = penalty * np.diag([*np.ones(x.shape[1] - 1), 1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def with_features(docs: DataFrame, lexicons: list[dict[str, float]], which: Column, text_col: str = "text") -> DataFrame:
    """Add features: the text's, by the lexicon with the number ``which``."""
    keep = [c for c in docs.columns if c != "features"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        makers = [text_features(x) for x in lexicons]
        for batch in batches:
            rows = [makers[k.as_py()](t.as_py()) for k, t in zip(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(rows, pa.list_(pa.float64()))], [*keep, "features"])

    schema = "".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)
    return docs.select(*keep, which.alias("lexicon_no"), text_of(text_col).alias("scored_text")).mapInArrow(
        compute, schema + "features array<double>")


def learn(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> tuple[dict[str, float], list[float]]:
    """Learn a lexicon and a model from ``labelled`` (id, text, toxic).

    ``labelled`` must hold at most about ``fit_rows`` rows.  The model is
    fitted to texts read with the lexicon of the other half, so that it does
    not take learned words for better than they are.  Without labels of both
    kinds the lexicon is empty and every text gets the share of toxic ones.
    """
    sample = settle(labelled.where(F.col("toxic").isin(0, 1)).select(
        (order_key("id", seed=2) % 2).cast("int").alias("fold"), F.col("toxic").cast("int").alias("toxic"), text_of().alias("text")))
    sizes = dict.fromkeys(("n00", "n01", "n10", "n11"), 0)
    sizes |= {f"n{r.fold}{r.toxic}": r["count"] for r in sample.groupBy("fold", "toxic").count().collect()}
    toxic, clean = F.col("n01") + F.col("n11"), F.col("n00") + F.col("n10")
    odds = (toxic + 0.5) / (clean + 0.5) * ((sizes["n00"] + sizes["n10"] + 1) / (sizes["n01"] + sizes["n11"] + 1))
    terms = (count_terms(sample).where((toxic >= 3) & (odds >= math.exp(2)))
             .orderBy("term").toPandas())  # bounded by the words of the labelled sample
    halves = [term_weights(terms, sizes, (1 - f,)) for f in (0, 1)]
    seen = with_features(sample, halves, F.col("fold")).select("features", "toxic").toPandas()
    if seen["toxic"].nunique() < 2:
        share = min(max(float(seen["toxic"].mean()) if len(seen) else 0.0, 1e-6), 1 - 1e-6)
        return {}, [0.0] * 5 + [math.log(share / (1 - share))]
    model = fit_logistic(np.array(seen["features"].tolist()), seen["toxic"].to_numpy())
    return term_weights(terms, sizes, (0, 1)), model.tolist()


def score_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, text_col: str = "text",
                   id_col: str = "doc_id") -> DataFrame:
    """Add score (0 to 1) and predicted (1 from THRESHOLD on) to every document.

    ``labels`` (doc_id, toxic 0 or 1) names the documents to learn from; about
    ``fit_rows`` of them are used, drawn at random by id.  Whole texts are
    scored, null as empty; repeated rows get equal scores and an empty table
    gives an empty result.  Columns named like an added one are replaced.
    """
    usable = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("label_id"), "toxic")
    share = fit_rows / max(usable.count(), 1)
    drawn = usable.where(order_key("label_id", seed=1) < int(min(share, 1) * (1 << KEY_BITS)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lexicon, model = learn(texts.join(F.broadcast(drawn), F.col("id") == F.col("label_id")), fit_rows)
    keep = [c for c in docs.columns if c not in ("score", "predicted")]
    found = with_features(docs.select(*keep), [lexicon], F.lit(0), text_col)
    linear = sum((F.col("features")[i] * w for i, w in enumerate(model[:-1])), F.lit(model[-1]))
    return (found.withColumn("score", 1 / (1 + F.exp(-linear)))
                 .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")).drop("features"))


def is_held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, whose labels are kept for testing."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out quarter."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(~is_held_out())
    return score_toxicity(docs, labels).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
