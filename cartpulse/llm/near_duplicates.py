"""Join documents whose sets of five-word shingles are at least 0.8 alike.

Similar texts share MinHash values.  Texts that agree on all values of a band
meet in a bucket.  Pairs are compared by their values, a few at a time, and a
pair is dropped as soon as the probability that it reaches the threshold, given
the matches so far, is below a tolerance.  What the remaining pairs connect is
verified exactly, text against text.

In a bucket, each text is first paired with one leader, which connects large
groups of similar texts at little cost.  Then all texts of the bucket that are
not connected yet are compared with each other.  Two texts that are 0.8 alike
share ten of the 32 bands on average and none in three cases of a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACE, read_documents, settle, text_of
from .components import connected_components

THRESHOLD = 0.8
SHINGLE_WORDS = 5
BANDS, ROWS = 32, 5
STEP = 32  # values compared at a time
TOLERANCE = 1e-5
BLOCK = 512  # texts compared with each other at a time
TASK_TEXTS = 2_000
SKETCH_BLOCK = 2_048  # sketches compared with each other at a time
STRIP = 128


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, given the words' hashes.  A shorter
    text is one shingle."""
    words = words.astype(np.uint64)
    n = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    total = np.full(n, len(words) if len(words) < SHINGLE_WORDS else SHINGLE_WORDS, dtype=np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        total = (total ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def least_matches(seen: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """The fewest matches among ``seen`` values with which a pair may still
    reach the threshold, all similarities being equally likely beforehand."""
    tail = 0.0
    for matches in range(seen + 1):
        tail += comb(seen + 1, matches) * threshold ** matches * (1 - threshold) ** (seen + 1 - matches)
        if tail >= tolerance:
            return matches
    return seen


def pruning_steps() -> list[tuple[int, int]]:
    """After how many values a pair is looked at, and the matches it needs."""
    return [(k, least_matches(k)) for k in range(STEP, BANDS * ROWS + 1, STEP)]


def signatures(words: DataFrame) -> DataFrame:
    """MinHash every text.  ``words`` ends with the column words (hashes);
    it is replaced by bands (a bucket per band) and sketch (a byte per value)."""
    random = np.random.default_rng(7)
    factor, shift = (random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) for _ in range(2))
    factor |= np.uint32(1)
    names = words.columns[:-1]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, bands, sketches = batch.column(batch.num_columns - 1), [], []
            flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            for start, end in zip([0, *ends[:-1]], ends):
                if start == end:
                    bands.append([])
                    sketches.append(b"")
                    continue
                all_ = (shingles(flat[start:end]) >> np.uint64(32)).astype(np.uint32)
                least = np.min([(all_[i:i + 1024, None] * factor + shift).min(axis=0) for i in range(0, len(all_), 1024)], axis=0)
                key = np.arange(BANDS, dtype=np.uint64)
                for column in least.reshape(BANDS, ROWS).T:
                    key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(31)
                bands.append(key.view(np.int64))
                sketches.append((least & np.uint32(255)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                                             [*names, "bands", "sketch"])

    schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in words.select(*names).schema)
    return words.mapInArrow(sign, schema + "bands array<long>, sketch binary")


def prune(pairs: DataFrame) -> DataFrame:
    """Keep the pairs (a, b, sketch_a, sketch_b) that may reach the threshold."""
    steps = pruning_steps()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
                        for c in ("sketch_a", "sketch_b"))
            left, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            for seen, least in steps:
                matches[left] += (one[left, seen - STEP:seen] == two[left, seen - STEP:seen]).sum(axis=1)
                left = left[matches[left] >= least]
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(left)) for c in ("a", "b")], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def join_roots(roots: np.ndarray, sketches: np.ndarray, one: np.ndarray, two: np.ndarray,
               steps: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Compare the texts at the places ``one`` with those at ``two`` unless
    they have the same root.  Returns pairs of roots that connect what all
    pairs that may reach the threshold connect, fewer than there are roots."""
    names, code = np.unique(roots, return_inverse=True)
    label, values = np.arange(len(names)), np.ascontiguousarray(sketches.T)
    one = one[np.argsort(code[one], kind="stable")]  # a large group then fills whole strips
    for at in range(0, len(one), STRIP):
        rows = one[at:at + STRIP]
        mine = label[code[rows]]
        others = two if mine.min() < mine.max() else two[label[code[two]] != mine[0]]
        left = mine[:, None] != label[code[others]]
        matches = np.zeros(left.shape, dtype=np.uint8)
        for seen, least in steps:
            if not left.any():
                break
            for k in range(seen - STEP, seen):
                matches += (values[k, rows][:, None] == values[k, others]).view(np.uint8)
            left &= matches >= least
        a, b = np.nonzero(left)
        a, b = code[rows[a]], code[others[b]]
        while (label[a] != label[b]).any():
            np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
            while (label != label[label]).any():
                label = label[label]
    moved = label != np.arange(len(names))
    return names[moved], names[label[moved]]


def compare_buckets(shared: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """Compare all texts that share a bucket and are in different groups.

    ``shared``: band, n (texts in the bucket), node; ``groups``: node, root;
    ``sketches``: node, sketch.  Returns edges (a, b) between roots.
    """
    placed = (shared.where("n > 2").select("band", "n", "node").join(groups, "node", "left")
                    .withColumn("root", F.coalesce("root", "node")))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    members = settle(placed.join(mixed, "band").withColumn("blocks", F.ceil(F.col("n") / SKETCH_BLOCK).cast("int"))
                           .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    tasks = max(1, members.count() // TASK_TEXTS)
    blocked = (members.withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("band"), F.lit(tasks))).otherwise(F.col("band")))
                      .join(sketches, "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                      .select("task", "band", "root", "sketch", "block", F.least("block", "other").alias("block_a"),
                              F.greatest("block", "other").alias("block_b")))
    steps = pruning_steps()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out, one, two = [], rows["block_a"].iloc[0], rows["block_b"].iloc[0]
        for _, group in rows.groupby("band", sort=False):
            table = np.frombuffer(b"".join(group["sketch"]), np.uint8).reshape(len(group), -1)
            block = group["block"].to_numpy()
            out.append(join_roots(group["root"].to_numpy(), table, np.flatnonzero(block == one), np.flatnonzero(block == two), steps))
        return pd.DataFrame({"a": np.concatenate([a for a, _ in out]), "b": np.concatenate([b for _, b in out])})

    return blocked.groupBy("task", "block_a", "block_b").applyInPandas(compare, "a long, b long")


def links_among(sets: list[np.ndarray], threshold: float = THRESHOLD) -> np.ndarray:
    """Which of these shingle sets (sorted, without repeats) are alike."""
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    values, code, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    shared = np.cumsum(counts > 1) - 1  # only these can be in common
    there = counts[code] > 1
    owner, column = owner[there], shared[code[there]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [first, first + 4096])
        table = np.zeros((len(sets), 4096), dtype=np.float32)
        table[owner[low:high], column[low:high] - first] = 1
        common += table @ table.T
    return common >= threshold * (sizes[:, None] + sizes - common) - 1e-3


def verify(members: DataFrame) -> DataFrame:
    """Compare the texts of each candidate group exactly.

    ``members``: node, root, block_a, block_b, block, copies, words, task.
    Returns, per text and pair of blocks, links (documents it is alike to)
    and local (the smallest node it is connected to here).
    """
    def check(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.groupby("root", sort=False):
            nodes, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
            alike = links_among([np.unique(shingles(np.asarray(w))) for w in group["words"]])
            np.fill_diagonal(alike, False)
            if group["block_a"].iloc[0] != group["block_b"].iloc[0]:
                alike &= block[:, None] != block
            local, old = nodes.copy(), None
            while old is None or (local != old).any():
                old = local
                local = np.minimum(local, np.where(alike, local, np.iinfo(np.int64).max).min(axis=1))
            out.append(pd.DataFrame({"node": nodes, "links": alike @ copies, "local": local}))
        return pd.concat(out)

    return members.groupBy("task", "block_a", "block_b").applyInPandas(check, "node long, links long, local long")


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Group documents by similarity: a row per row of ``docs`` with its id,
    class_id, n_links, kept and text_md5.

    class_id is the smallest id among the documents that links connect to this
    one, n_links the number of documents at least 0.8 alike, copies included.
    One row per class is kept, the one with the smallest id.  Words are runs of
    characters other than white space.  Texts without words (null, empty or
    blank) are alike to their exact copies only.  Null ids come last.  An empty
    table gives an empty result.
    """
    text = text_of(text_col)
    words = lambda t: F.transform(F.filter(F.split(t, SPACE + "+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    print_ = F.unhex(F.md5(text.cast("binary")))
    signed = settle(signatures(docs.select(F.col(id_col).alias("id"), print_.alias("print"), words(text).alias("words")))
                    .withColumn("node", F.monotonically_increasing_id()))
    # Of equal texts, one stands for all.
    texts = (signed.groupBy("print").agg(F.min(F.struct(F.col("id").isNull(), "id", "node")).alias("first"), F.count(F.lit(1)).alias("copies"))
                   .select("print", F.col("first.id").alias("id"), F.col("first.node").alias("node"), "copies"))
    texts = settle(texts)
    unique = signed.join(texts.select("node"), "node", "left_semi")

    buckets = unique.select("node", F.explode("bands").alias("band"))
    leaders = (buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min_by("node", F.xxhash64("node", "band")).alias("leader"))
                      .where("n > 1"))
    shared = settle(buckets.join(leaders, "band"))
    pairs = (shared.where("node <> leader")
                   .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct())
    sketches = signed.select("node", "sketch")
    candidates = prune(pairs.join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a")), "a")
                            .join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b")), "b"))
    led = settle(connected_components(candidates))
    more = compare_buckets(shared, led, sketches)
    groups = settle(connected_components(led.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(more)))

    sizes = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    tasks = max(1, groups.count() // TASK_TEXTS)
    members = (groups.join(sizes, "root").join(texts, "node")
                     .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
                     .withColumn("task", F.when(F.col("blocks") == 1, -1 - F.pmod(F.xxhash64("root"), F.lit(tasks))).otherwise(F.col("root"))))
    bodies = docs.select(F.col(id_col).alias("body_id"), print_.alias("body_print"), text.alias("body"))
    read = members.join(bodies, (F.col("print") == F.col("body_print")) & F.col("id").eqNullSafe(F.col("body_id"))).dropDuplicates(["node"])
    blocked = (read.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                   .select("node", "root", "task", "block", "copies", F.least("block", "other").alias("block_a"),
                           F.greatest("block", "other").alias("block_b"), words(F.col("body")).alias("words")))
    verified = settle(verify(blocked))

    roots = connected_components(verified.select(F.col("node").alias("a"), F.col("local").alias("b")))
    linked = verified.groupBy("node").agg(F.sum("links").alias("links"))
    placed = settle(texts.join(linked, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    first = placed.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "node")).alias("first"))
    classes = placed.join(first, "root").select("print", F.col("first.id").alias("class_id"), F.col("first.node").alias("first_node"),
                                                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (signed.select("id", "node", "print").join(classes, "print")
                  .select(F.col("id").alias(id_col), "class_id", "n_links", (F.col("node") == F.col("first_node")).alias("kept"),
                          F.lower(F.hex("print")).alias("text_md5")))


def without_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One document of each similarity class, the one with the smallest id.
    Rows equal in id and text stay or go together."""
    kept = near_duplicates(docs, text_col, id_col).where("kept").select(F.col(id_col).alias("kept_id"), F.col("text_md5").alias("kept_md5"))
    return docs.join(kept, docs[id_col].eqNullSafe(kept["kept_id"]) & (F.md5(text_of(text_col).cast("binary")) == kept["kept_md5"]), "left_semi")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similarity class of every document and its number of links."""
    return near_duplicates(read_documents(spark, data_dir).select("doc_id", "text")).drop("text_md5")
