"""Put documents into shards of near equal bytes, keeping groups together.

The differencing method of Karmarkar and Karp: every group starts as a partial
partition with all its bytes in one part.  The two partial partitions whose
parts differ most are joined again and again, the largest part of one with the
smallest of the other, until one partition is left.

Groups are dealt into blocks.  Each block is solved by one task; the blocks'
results are partial partitions themselves and are joined the same way.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import order_key, read_documents, settle, text_of, with_sum_before

SHARDS = 40


def difference(parts: np.ndarray) -> np.ndarray:
    """Join partial partitions by differencing.

    ``parts`` has a row per partial partition and a column per part.  Returns,
    in the same shape, the part of the joined partition that each goes to.
    """
    count, width = parts.shape
    order = np.argsort(-parts, axis=1, kind="stable")
    sums = list(np.take_along_axis(parts, order, axis=1))
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    joins = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        total = sums[a] + sums[b][::-1]
        rank = np.argsort(-total, kind="stable")
        sums[a] = sums[b] = None
        joins.append((a, b, rank))
        sums.append(total[rank])
        heapq.heappush(heap, (int(sums[-1][-1] - sums[-1][0]), len(sums) - 1))
    # Walk back from the last partition; places[i][k] is where the k-th
    # largest part of partition i ends up.
    places: list[np.ndarray | None] = [None] * len(sums)
    places[-1] = np.arange(width)
    for i in range(len(joins) - 1, -1, -1):
        a, b, rank = joins[i]
        at = np.empty(width, dtype=np.int64)
        at[rank] = places[count + i]
        places[a], places[b] = at, at[::-1]
        places[count + i] = None
    result = np.empty((count, width), dtype=np.int64)
    for i in range(count):
        result[i, order[i]] = places[i]
    return result


def assign_parts(nodes: DataFrame, shards: int, block_nodes: int) -> DataFrame:
    """Map every (node, part) of ``nodes`` (node, part, bytes) to a shard."""
    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        codes, ids = pd.factorize(rows["node"], sort=True)
        table = np.zeros((len(ids), shards), dtype=np.int64)
        table[codes, rows["part"]] = rows["bytes"]
        return pd.DataFrame({"block": rows["block"], "node": rows["node"], "part": rows["part"],
                             "joined": difference(table)[codes, rows["part"]], "bytes": rows["bytes"]})

    count = nodes.agg(F.count_distinct("node")).first()[0]
    blocks = max(1, -(-count // block_nodes))
    solved = settle(nodes.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)))
                         .groupBy("block").applyInPandas(solve, "block long, node long, part int, joined int, bytes long"))
    if blocks == 1:
        return solved.select("node", "part", F.col("joined").alias("shard"))
    upper = assign_parts(solved.groupBy(F.col("block").alias("node"), F.col("joined").alias("part"))
                               .agg(F.sum("bytes").alias("bytes")), shards, block_nodes)
    upper = upper.select(F.col("node").alias("block"), F.col("part").alias("joined"), "shard")
    return solved.join(upper, ["block", "joined"]).select("node", "part", "shard")


def shard_by_bytes(rows: DataFrame, group: str, size: str, id_col: str = "doc_id", shards: int = SHARDS,
                   block_nodes: int = 20_000) -> DataFrame:
    """Add shard (from 0) and slot (gapless from 0 within the shard).

    Rows with equal ``group`` (a long without nulls) share a shard; shards get
    near equal sums of ``size``.  A group larger than a shard's share fills
    its shard alone.  Repeated rows each get a slot; an empty table gives an
    empty result.  ``rows`` is read several times, so pass a settled table.
    """
    nodes = (rows.groupBy(F.col(group).alias("node")).agg(F.sum(size).alias("bytes"))
                 .withColumn("part", F.lit(0)))
    placed = assign_parts(settle(nodes), shards, block_nodes).select("node", "shard")
    keyed = (rows.join(placed, F.col(group) == F.col("node")).drop("node")
                 .withColumn("slot_key", order_key(F.col(id_col), F.col(group))).withColumn("slot_one", F.lit(1)))
    return (with_sum_before(keyed, "shard", "slot_key", [id_col], "slot_one", rows.count(), "slot")
            .drop("slot_key", "slot_one"))


def text_bytes(text: Column) -> Column:
    return F.octet_length(text).cast("long")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of near equal bytes for all documents; copies of a text stay
    together.  A document weighs its UTF-8 bytes plus 16 for its header.

    Groups are found by a 64-bit hash of the text: a collision would only keep
    two different texts together.
    """
    rows = settle(read_documents(spark, data_dir).select(
        "doc_id", (text_bytes(text_of()) + 16).alias("size"), F.crc32(text_of().cast("binary")).alias("text_crc32"),
        F.xxhash64(text_of()).alias("text_group")))
    return shard_by_bytes(rows, "text_group", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
