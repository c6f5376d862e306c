"""Mine hard negatives: rows of other labels that score high against an anchor,
yet clearly lower than one of its own.

Scores are inner products.  A vector is cut into segments, and each segment's
mean and deviation are kept.  Over one segment of length n, the product of two
vectors lies within n * (mean * mean +- deviation * deviation).  These bounds
rule out pairs on a few long segments first, then on many short ones; only what
is left is scored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import settle

LEVELS = (4, 16)  # segments a vector is cut into, coarse ones first
ROWS_PER_BLOCK, ANCHORS_PER_BLOCK = 32_768, 8_192
ANCHOR_STRIP, ROW_STRIP = 512, 1_024  # compared at a time


def matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, filled up with zeros to whole segments."""
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    width = -(-max(int(sizes.max(initial=0)), 1) // LEVELS[-1]) * LEVELS[-1]
    table = np.zeros((len(sizes), width))
    table[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return table


def summaries(table: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each level's means and deviations, times the root of the segment length."""
    cut = [table.reshape(len(table), n, -1) for n in LEVELS]
    return [(s.mean(axis=2) * s.shape[2] ** 0.5, s.std(axis=2) * s.shape[2] ** 0.5) for s in cut]


def products(one: np.ndarray, two: np.ndarray, alive: np.ndarray) -> np.ndarray:
    """Inner products of the pairs that are alive."""
    if alive.mean() > 1 / 32:
        return (one @ two.T)[alive]
    i, j = np.nonzero(alive)
    return np.einsum("ij,ij->i", one[i], two[j])


def first_in_bands(anchor: np.ndarray, score: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the first ``k`` entries of every band are, and whether they exist.

    Entries are sorted by anchor, then by score, highest first.
    """
    ends = np.searchsorted(anchor, np.arange(len(low)), side="right")
    starts = np.searchsorted(anchor, np.arange(len(low)))
    top, bottom = score.max(initial=0), score.min(initial=0)
    key = anchor * (top - bottom + 2) + (top - score)
    wanted = np.arange(len(low))[:, None] * (top - bottom + 2) + (top - np.clip(high, bottom - 1, top))
    begin = np.maximum(np.searchsorted(key, wanted), starts[:, None])
    places = begin[:, :, None] + np.arange(k)
    there = places < ends[:, None, None]
    places = np.where(there, places, 0)
    return places, there & (score[places] >= low[:, :, None] if len(score) else False)


def best_in_block(anchors: dict, rows: dict, same_label: bool, k: int) -> dict[str, np.ndarray]:
    """For each band (low to high) of each anchor, the first ``k`` rows by
    score, then id, among those of the same or of other labels."""
    low, high = anchors["low"], anchors["high"]
    open_ = low <= high
    least, most = np.where(open_, low, np.inf), np.where(open_, high, -np.inf)
    floor, ceiling = least.min(axis=1), most.max(axis=1)
    pool = [np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)]  # anchor, score, row
    places, there = np.zeros((*low.shape, k), np.int64), np.zeros((*low.shape, k), bool)
    for at in range(0, len(rows["id"]), ROW_STRIP):
        strip = slice(at, at + ROW_STRIP)
        alive = (anchors["label"][:, None] == rows["label"][strip]) == same_label
        alive &= anchors["id"][:, None] != rows["id"][strip]
        for (mean_a, dev_a), (mean_r, dev_r) in zip(anchors["levels"], rows["levels"]):
            middle, spread = products(mean_a, mean_r[strip], alive), products(dev_a, dev_r[strip], alive)
            spread += 1e-9 * (np.abs(middle) + spread) + 0.5  # rounding; scores are whole numbers
            which = np.nonzero(alive)[0]
            alive[alive] = (middle + spread >= floor[which]) & (middle - spread <= ceiling[which])
        score = products(anchors["vector"], rows["vector"][strip], alive).round()
        which, row = np.nonzero(alive)
        fits = (score >= floor[which]) & (score <= ceiling[which])
        if not fits.any():
            continue
        pool = [np.concatenate(x) for x in zip(pool, (which[fits], score[fits], row[fits] + at))]
        order = np.lexsort((pool[2], -pool[1], pool[0]))  # rows are sorted by id
        pool = [x[order] for x in pool]
        places, there = first_in_bands(pool[0], pool[1], low, high, k)
        kept, places_kept = np.unique(places[there], return_inverse=True)
        floor = np.where(there[:, :, -1], pool[1][places[:, :, -1]], least).min(axis=1)
        pool = [x[kept] for x in pool]
        places = np.zeros_like(places)
        places[there] = places_kept
    anchor, band, _ = np.nonzero(there)
    picked = places[there]
    return {"anchor_id": anchors["id"][anchor], "band": band, "id": rows["id"][pool[2][picked]], "score": pool[1][picked].astype(np.int64)}


def compare_blocks(same_label: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "band": [], "id": [], "score": []}
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            all_ = {"id": rows["id"].to_numpy(), "label": rows["label"].to_numpy(), "vector": matrix(rows["vector"])}
            for at in range(0, anchors.num_rows, ANCHOR_STRIP):
                strip = anchors.slice(at, ANCHOR_STRIP)
                one = {"id": strip["id"].to_numpy(), "label": strip["label"].to_numpy(), "vector": matrix(strip["vector"])}
                width = max(one["vector"].shape[1], all_["vector"].shape[1])
                for side in (one, all_):
                    if side["vector"].shape[1] < width or "levels" not in side:
                        side["vector"] = np.pad(side["vector"], ((0, 0), (0, width - side["vector"].shape[1])))
                        side["levels"] = summaries(side["vector"])
                for c in ("low", "high"):
                    one[c] = strip[c].combine_chunks().flatten().to_numpy().reshape(strip.num_rows, -1)
                for name, values in best_in_block(one, all_, same_label, k).items():
                    out[name].append(values)
        types = {"anchor_id": pa.int64(), "band": pa.int32(), "id": pa.int64(), "score": pa.int64()}
        return pa.table({c: pa.array(np.concatenate(v) if v else [], t) for (c, v), t in zip(out.items(), types.values())})
    return compare


def best_rows(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, same_label: bool, k: int) -> DataFrame:
    """Compare all anchors (id, label, vector, low, high) with all rows (id,
    label, vector), block by block: anchor_id, band, rank, id, score."""
    spark = rows.sparkSession
    row_blocks = max(-(-n_rows // ROWS_PER_BLOCK), min(2 * spark.sparkContext.defaultParallelism, -(-n_rows // ROW_STRIP)), 1)
    anchor_blocks = max(-(-n_anchors // ANCHORS_PER_BLOCK), 1)
    deal = lambda df, own, n, other, m: (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
                                           .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))))
    anchors = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])  # else both sides hold the same columns
    left = deal(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy("anchor_block", "row_block")
    right = deal(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy("anchor_block", "row_block")
    found = left.cogroup(right).applyInArrow(compare_blocks(same_label, k), "anchor_id long, band int, id long, score long")
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor (rows for which the condition ``is_anchor`` holds) and
    each of its first ``positives`` rows of the same label, the first
    ``negatives`` rows of other labels that score ``least`` to ``most`` percent
    of what the positive does.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Higher scores come first, then smaller ids.  A component x
    is read as floor(scale * x), so scores are whole numbers and the same
    everywhere; they are exact up to 2^53.

    Rows take no part if their id, label or vector is null, or if the vector
    holds a null or a number that is not finite.  Vectors of unequal length are
    compared over the components that both have.  Ids name rows; repeated ones
    are compared as they stand, but never with themselves.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()
                           & ~F.exists(vector_col, odd))
    table = settle(usable.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.expr(is_anchor).alias("anchor"),
                                 F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))
    rows, anchors = table.drop("anchor"), table.where("anchor").drop("anchor")
    sizes = table.agg(F.count_if("anchor"), F.count(F.lit(1))).first()
    whole = F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf")))
    own = settle(best_rows(anchors.withColumns(dict(zip(("low", "high"), whole))), rows, *sizes, True, positives)
                 .select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))

    # A band of scores for each positive; short lists are filled up with bands that hold nothing.
    bands = own.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("own"))
    at = lambda c, none: F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.coalesce(c(F.get("own", i - 1)["positive_score"]), F.lit(none)))
    banded = (anchors.join(bands, anchors["id"] == bands["anchor_id"])
                     .select("id", "label", "vector", at(lambda s: F.ceil(s * least / 100).cast("double"), 1.0).alias("low"),
                             at(lambda s: F.floor(s * most / 100).cast("double"), 0.0).alias("high")))
    other = best_rows(banded, rows, *sizes, False, negatives)
    return (other.withColumn("place", F.col("band") + 1).join(own, ["anchor_id", "place"])
                 .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
