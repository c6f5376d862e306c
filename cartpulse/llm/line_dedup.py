"""Drop lines that many documents repeat, and keep that reversible.

An index holds, for every long line, a reference from each document that has
it.  Documents can be added and removed at any time.  Sharded cuckoo filters
name the lines that are repeated often enough now; they take insertions and
deletions as counts cross the limit.  Applied to documents, the filters sort
out most lines in place, and the exact table decides about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import free_name, read_documents, settle, text_of

MIN_DOCS = 3
MIN_CHARS = 20
SHARDS = 64

# Filters up to this size are sent to every task.  Beyond it they are left out
# and the exact table decides about every line.
FILTER_BYTES = 64 << 20


class CuckooFilter:
    """A set of 64-bit keys in about three bytes each.

    Says yes for every key in it and, rarely, for others.  An overfull filter
    says yes to everything.
    """

    SLOTS = 4

    def __init__(self, table: np.ndarray, overfull: bool = False) -> None:
        self.table, self.overfull = table, overfull

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(keys, 1) * 1.5 / cls.SLOTS))))
        return cls(np.zeros((buckets, cls.SLOTS), dtype=np.uint16))

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key."""
        keys = keys.astype(np.uint64)
        prints = (keys >> np.uint64(48)).astype(np.int64) | 1
        first = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, self.other(first, prints)

    def other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ ((prints * 0x5BD1E995) & (len(self.table) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        if self.overfull:
            return np.ones(len(keys), dtype=bool)
        prints, first, second = self.places(keys)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        for mark, *buckets in zip(*(p.tolist() for p in self.places(keys))):
            for b in buckets:
                if not self.table[b].all():
                    break
            for kick in range(500):
                row = self.table[b]
                if not row.all():
                    row[int(np.argmin(row != 0))] = mark
                    break
                row[kick % self.SLOTS], mark = mark, int(row[kick % self.SLOTS])
                b = int(self.other(b, mark))
            else:
                self.overfull = True

    def remove(self, keys: np.ndarray) -> None:
        for mark, *buckets in zip(*(p.tolist() for p in self.places(keys))):
            for b in buckets:
                at = np.flatnonzero(self.table[b] == mark)
                if len(at):
                    self.table[b, at[0]] = 0
                    break


def line_keys(texts: DataFrame) -> DataFrame:
    """Replace the last column, a text, by digests: one per line, null for
    lines too short to count.  Lines are equal when they are after white space
    at both ends is stripped and A-Z lowered."""
    names = [*texts.columns[:-1], "digests"]

    def key(line: bytes) -> bytes | None:
        bare = line.strip(b" \t\n\x0b\x0c\r").lower()  # bytes: only A-Z change
        short = len(bare) < MIN_CHARS or len(bare) < 4 * MIN_CHARS and len(bare.decode()) < MIN_CHARS
        return None if short else sha256(bare).digest()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = batch.column(batch.num_columns - 1).cast(pa.binary())
            keys = [[key(line) for line in (text.as_py() or b"").split(b"\n")] for text in read]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(keys, pa.list_(pa.binary()))], names)

    schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in texts.select(*names[:-1]).schema)
    return texts.mapInArrow(compute, schema + "digests array<binary>")


def short_key(digest: Column) -> Column:
    """The digest's first eight bytes as a number."""
    return F.conv(F.hex(F.substring(digest, 1, 8)), 16, -10).cast("long")


@dataclass
class LineIndex:
    """references: digest, id (one row per document and line); filters: shard,
    overfull, slots (one row per shard); min_docs: documents that make a line
    repeated."""

    references: DataFrame
    filters: DataFrame
    min_docs: int = MIN_DOCS

    def counts(self) -> DataFrame:
        """The repeated lines: digest, docs and last_id, the largest id."""
        return (self.references.groupBy("digest").agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("last_id"))
                               .where(F.col("docs") >= self.min_docs))

    def add(self, docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> LineIndex:
        """The index with ``docs`` inserted; their ids must be new."""
        keys = line_keys(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
        # As text, since Spark compares every binary value with every other.
        once = F.array_distinct(F.transform(F.array_compact("digests"), lambda d: F.hex(d)))
        new = settle(keys.select(F.explode(once).alias("digest"), "id").withColumn("digest", F.unhex("digest")))
        return self.changed(self.references.unionAll(new), new)

    def remove(self, ids: DataFrame) -> LineIndex:
        """The index without the documents in the first column of ``ids``."""
        gone = self.references.join(ids.select(F.col(ids.columns[0]).alias("gone_id")).distinct(), F.col("id").eqNullSafe(F.col("gone_id")))
        left = self.references.join(ids.select(F.col(ids.columns[0]).alias("gone_id")), F.col("id").eqNullSafe(F.col("gone_id")), "left_anti")
        return self.changed(settle(left), settle(gone.select("digest", "id")))

    def changed(self, references: DataFrame, touched: DataFrame) -> LineIndex:
        """The index with other references.  Filters change where the count of
        a touched line crosses the limit."""
        now = LineIndex(references, self.filters, self.min_docs)
        keys = touched.select("digest").distinct() if not self.filters.isEmpty() else None
        mark = lambda df, sign: (df if keys is None else df.join(keys, "digest", "left_semi")).select("digest", F.lit(sign).alias("sign"))
        moves = (mark(now.counts(), 1).unionAll(mark(self.counts(), -1)).groupBy("digest").agg(F.sum("sign").alias("sign"))
                 .where("sign <> 0").select(F.pmod(short_key(F.col("digest")), F.lit(SHARDS)).alias("shard"),
                                            short_key(F.col("digest")).alias("key"), "sign"))

        def update(moves: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            shard = int((moves if len(moves) else old)["shard"].iloc[0])
            up, down = (moves["key"][moves["sign"] == s].to_numpy() for s in (1, -1))
            if len(old):
                table = np.frombuffer(old["slots"].iloc[0], dtype=np.uint16).reshape(-1, CuckooFilter.SLOTS).copy()
                cuckoo = CuckooFilter(table, bool(old["overfull"].iloc[0]))
            else:
                cuckoo = CuckooFilter.sized(2 * len(up))
            cuckoo.remove(down)
            cuckoo.add(up)
            return pd.DataFrame({"shard": [shard], "overfull": [cuckoo.overfull], "slots": [cuckoo.table.tobytes()]})

        now.filters = settle(moves.groupBy("shard").cogroup(self.filters.groupBy("shard"))
                                  .applyInPandas(update, "shard long, overfull boolean, slots binary"))
        return now

    def suspects(self, lines: DataFrame) -> DataFrame:
        """Cut the column digests of ``lines``, the last one, to those that the
        filters say are repeated; null elsewhere."""
        size = self.filters.agg(F.sum(F.length("slots"))).first()[0] or 0
        if size > FILTER_BYTES:
            return lines
        sent = lines.sparkSession.sparkContext.broadcast({r.shard: (r.slots, r.overfull) for r in self.filters.collect()})

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = {s: CuckooFilter(np.frombuffer(t, dtype=np.uint16).reshape(-1, CuckooFilter.SLOTS), o)
                       for s, (t, o) in sent.value.items()}
            for batch in batches:
                lists = batch.column(batch.num_columns - 1)
                flat = lists.flatten()
                there = np.flatnonzero(flat.is_valid().to_numpy(zero_copy_only=False))
                keys = np.array([int.from_bytes(d.as_buffer()[:8], "big", signed=True) for d in flat.take(pa.array(there))], dtype=np.int64)
                hit = np.zeros(len(flat), dtype=bool)
                for shard in np.unique(keys % SHARDS).tolist():
                    own = keys % SHARDS == shard
                    if shard in filters:
                        hit[there[own]] = filters[shard].contains(keys[own])
                offsets = pa.array(np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]), pa.int32())
                kept = pa.ListArray.from_arrays(offsets, pc.if_else(pa.array(hit), flat, pa.scalar(None, flat.type)))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], kept], batch.schema.names)

        return lines.mapInArrow(cut, lines.schema)


def empty_index(spark: SparkSession, id_type: str = "long", min_docs: int = MIN_DOCS) -> LineIndex:
    return LineIndex(spark.createDataFrame([], f"digest binary, id {id_type}"),
                     spark.createDataFrame([], "shard long, overfull boolean, slots binary"), min_docs)


def drop_repeated_lines(docs: DataFrame, index: LineIndex, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Drop the repeated lines of ``index`` from all its documents but the one
    with the largest id.

    The text column of the result holds the lines that stay; n_lines and
    n_dropped are added.  Null and empty texts are one empty line.  Rows with
    the same id each count as a document, and keep or lose a line together.
    An empty table gives an empty result.  Columns of ``docs`` named like an
    added one are replaced.
    """
    keep = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    print_, drop = (free_name(docs, n) for n in ("text_print", "dropped_lines"))
    marked = docs.select(*keep).withColumn(print_, F.xxhash64(text_of(text_col)))
    lines = index.suspects(line_keys(marked.select(F.col(id_col).alias("id"), F.col(print_).alias("print"), F.col(text_col).alias("text"))))
    found = lines.select("id", "print", F.posexplode("digests").alias("line", "digest")).where(F.col("digest").isNotNull())
    gone = (found.join(index.counts(), "digest").where(~F.col("id").eqNullSafe(F.col("last_id")))
                 .groupBy("id", "print").agg(F.collect_set("line").alias("lines")))
    joined = marked.join(gone.select(F.col("id").alias("gone_id"), F.col("print").alias("gone_print"), F.col("lines").alias(drop)),
                         F.col(id_col).eqNullSafe(F.col("gone_id")) & (F.col(print_) == F.col("gone_print")), "left")
    # The numbers of the lines that stay, then the lines: linear in both.  The
    # outer array has the text split once.
    staying = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(drop))
    kept_lines = F.transform(F.array(F.split(text_of(text_col), "\n")), lambda lines: F.transform(staying(lines), lambda i: F.get(lines, i)))[0]
    left = F.when(F.col(drop).isNull(), text_of(text_col)).otherwise(F.array_join(kept_lines, "\n"))
    return joined.select(*[left.alias(c) if c == text_col else c for c in keep],
                         F.size(F.split(text_of(text_col), "\n")).cast("long").alias("n_lines"),
                         F.when(F.col(drop).isNull(), 0).otherwise(F.size(drop)).cast("long").alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What dropping repeated lines leaves of every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    index = empty_index(spark).add(docs)
    return drop_repeated_lines(docs, index).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
