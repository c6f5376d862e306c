"""Running best sellers since UTC midnight at the end of every window.

Counts only grow and the ranking (sells desc, product asc) is total, so the
top ``n`` after a window lies within the top ``n`` before it plus the products
sold in it, and of those only the ``n`` with the highest counts can be among
them.  Spark ranks each window's products; what is left, ``n`` rows per window
however many records and products there are, is folded day by day.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import day_key, floor_to, utc_day
from ..operators.parsing import parse_order_lines
from ..operators.ranking import SLOT_NAMES, top_k, top_k_slots
from ..sources.feeds import distinct_records
from ..sources.tables import read_table

LEADERS = 3


def _running_leaders(n: int):
    """Fold over one day's windows.  Self-contained so that it is shipped to
    the Python workers by value."""
    def fold(pdf):
        rows, top = [], {}
        pdf = pdf.sort_values("window_end")
        for end, sold in groupby(zip(pdf["window_end"], pdf["productid"], pdf["sells"]), itemgetter(0)):
            counts = top | {product: sells for _, product, sells in sold}
            top = dict(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:n])
            rows += [(pdf["d"].iat[0], end, i + 1, product, sells) for i, (product, sells) in enumerate(top.items())]
        return pd.DataFrame(rows, columns=["d", "window_end", "rank", "productid", "sells"])
    return fold


def top_products_series(order_feed: DataFrame, every_seconds: int = 30, n: int = LEADERS) -> DataFrame:
    recs = distinct_records(parse_order_lines(order_feed, 2, keep=["topic", "partition", "offset", "timestamp"]))
    recs = recs.select(utc_day("timestamp").alias("d"), floor_to("timestamp", every_seconds).alias("ws"),
                       F.col("product_id").alias("productid"))
    return running_leaders(recs.groupBy("d", "ws", "productid").agg(F.count(F.lit(1)).alias("n")), every_seconds, n)


def running_leaders(per_window: DataFrame, every_seconds: int = 30, n: int = LEADERS) -> DataFrame:
    """The best sellers since midnight at each window end, from the units ``n``
    of each day ``d``, window start ``ws`` and productid."""
    width = F.expr(f"INTERVAL {every_seconds} SECONDS")
    running = Window.partitionBy("d", "productid").orderBy("ws").rowsBetween(Window.unboundedPreceding, 0)
    updates = per_window.select("d", (F.col("ws") + width).alias("window_end"), "productid", F.sum("n").over(running).alias("sells"))
    best = top_k(updates, ["d", "window_end"], [F.desc("sells"), F.col("productid")], n)
    ranked = best.drop("rank").groupBy("d").applyInPandas(
        _running_leaders(n), "d date, window_end timestamp, rank int, productid string, sells long")
    slots = top_k_slots(ranked, ["window_end", "d"], "productid", "sells", "productid", n)
    return slots.select("window_end", day_key("d").alias("date"), *SLOT_NAMES[:n])


def live_top_products_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running top three products since midnight at each 30-second window end."""
    return top_products_series(read_table(spark, data_dir, "order_feed"))


LIVE_TOP_PRODUCTS_SERIES_SQL = """
WITH l AS (SELECT DISTINCT topic, partition, "offset", timestamp,
                  CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ','), ',') END AS f FROM order_feed),
a AS (SELECT CAST(timezone('UTC', timestamp) AS DATE) AS d,
             to_timestamp((floor(epoch_us(timestamp) / 30000000) * 30 + 30)::DOUBLE) AS window_end,
             f[2] AS productid FROM l WHERE len(f) >= 2),
c AS (SELECT d, window_end, productid, count(*) AS n FROM a GROUP BY 1, 2, 3),
w AS (SELECT DISTINCT d, window_end FROM c),
cum AS (SELECT w.d, w.window_end, c.productid, sum(c.n) AS sells FROM w JOIN c
        ON c.d = w.d AND c.window_end <= w.window_end GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY sells DESC, productid) AS rank FROM cum)
SELECT w.window_end, CAST(strftime(w.d, '%Y%m%d') AS BIGINT) AS date,
       map(['productid', 'sells'], [coalesce(r1.productid, ''), coalesce(CAST(r1.sells AS VARCHAR), '0')]) AS first_info,
       map(['productid', 'sells'], [coalesce(r2.productid, ''), coalesce(CAST(r2.sells AS VARCHAR), '0')]) AS second_info,
       map(['productid', 'sells'], [coalesce(r3.productid, ''), coalesce(CAST(r3.sells AS VARCHAR), '0')]) AS third_info
FROM w
LEFT JOIN r r1 ON r1.window_end = w.window_end AND r1.rank = 1
LEFT JOIN r r2 ON r2.window_end = w.window_end AND r2.rank = 2
LEFT JOIN r r3 ON r3.window_end = w.window_end AND r3.rank = 3
"""
