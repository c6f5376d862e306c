"""Check the written stream output of the order totals against a batch
recount of the same feed, per UTC day.

Both sides add money in exact decimals; a day matches when it has the same
number of 30-second windows and the same money to the cent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import floor_to, utc_day
from ..operators.joins import price_lookup, with_price
from ..operators.parsing import parse_order_lines
from ..sources.feeds import distinct_records
from ..sources.store import ReportStore
from .jobs import order_partials


def batch_order_windows(order_feed: DataFrame, prices: DataFrame, every_seconds: int = 30) -> DataFrame:
    """(window_start, money) recounted from the feed in one batch plan."""
    lines = distinct_records(parse_order_lines(order_feed, 3, keep=["topic", "partition", "offset", "timestamp"]))
    priced = with_price(lines, price_lookup(prices))
    return priced.groupBy(floor_to("timestamp", every_seconds).alias("window_start")).agg(
        F.sum("money").alias("money"))


def reconcile_order_totals(spark: SparkSession, store: ReportStore, order_feed: DataFrame,
                           prices: DataFrame) -> DataFrame:
    stream = order_partials(spark, store).groupBy("window_start").agg(F.sum("money").alias("money"))
    stream_days = stream.groupBy(utc_day("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("stream_windows"), F.sum("money").alias("sm"))
    batch_days = batch_order_windows(order_feed, prices).groupBy(utc_day("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("batch_windows"), F.sum("money").alias("bm"))
    both = batch_days.join(stream_days, "day", "full").na.fill(0, ["stream_windows", "batch_windows"])
    same = ((F.col("stream_windows") == F.col("batch_windows")) &
            F.coalesce(F.col("sm") == F.col("bm"), F.lit(False)))
    return both.select("day", F.col("stream_windows").cast("bigint"), F.col("batch_windows").cast("bigint"),
                       F.coalesce("sm", F.lit(0)).cast("double").alias("stream_money"),
                       F.coalesce("bm", F.lit(0)).cast("double").alias("batch_money"),
                       same.alias("matches"))
