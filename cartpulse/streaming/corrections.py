"""Day totals that close after a grace period, and their corrections.

A record is late if its topic partition had already delivered, at a smaller
offset, a timestamp past the end of the record's day plus the grace.  So all
that has to be remembered of a closed day is the offset at which it closed.
Late records are stored apart from the others; the totals of the days that a
micro-batch touches are then written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import day_key, utc_day
from ..operators.joins import MONEY, with_price
from ..operators.parsing import (filter_successful_logins, filter_successful_registrations, parse_login_log,
                                 parse_order_lines, parse_registration_log)
from ..sources.feeds import feed_files, stream_feed
from ..sources.store import ReportStore
from ..sources.tables import read_table
from . import jobs
from .runner import StreamJob

GRACE_SECONDS = 3 * 3600
CLOSINGS = "topic string, partition int, offset bigint, day bigint, batch bigint"
LINES = "metric string, item string, late boolean, lines bigint, money decimal(38,2), day bigint, batch bigint"
TOTALS = "metric string, late_records bigint, closed_value double, final_value double, day bigint"


def closings(records: DataFrame, grace_seconds: int) -> DataFrame:
    """Per topic partition, the smallest offset at which a record shows that a
    day, and every day before it, has closed."""
    closed = F.date_sub(utc_day(F.timestamp_micros(F.unix_micros("timestamp") - grace_seconds * 1_000_000)), 1)
    return records.groupBy("topic", "partition", day_key(closed).alias("day")).agg(F.min("offset").alias("offset"))


def mark_late(records: DataFrame, closed: DataFrame) -> DataFrame:
    """Add ``late`` to records.  ``closed`` has few rows: topic partitions times
    days.  A day closes at the first sign of it or of any later day."""
    per_day = closed.groupBy("topic", "partition", "day").agg(F.min("offset").alias("offset"))
    days = records.select("topic", "partition", "day").distinct()
    later = days.join(per_day.withColumnsRenamed({"day": "sign", "offset": "closing"}), ["topic", "partition"]).where("sign >= day")
    at = later.groupBy("topic", "partition", "day").agg(F.min("closing").alias("closing"))
    late = F.coalesce(F.col("offset") > F.col("closing"), F.lit(False))
    return records.join(F.broadcast(at), ["topic", "partition", "day"], "left").withColumn("late", late).drop("closing")


def accepted_lines(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Accepted registrations, logins per user, and orders with their money, by
    day, late ones apart."""
    keep = ["timestamp", "day", "late"]
    of = lambda topic: records.where(F.col("topic") == topic)
    nothing = F.lit(0).cast(MONEY)
    registrations = filter_successful_registrations(parse_registration_log(of("user_register"), keep=keep)).select(
        F.lit("regCnt").alias("metric"), F.lit("").alias("item"), "day", "late", nothing.alias("money"))
    logins = filter_successful_logins(parse_login_log(of("user_login"), keep=keep)).select(
        F.lit("dau").alias("metric"), F.col("user_name").alias("item"), "day", "late", nothing.alias("money"))
    orders = with_price(parse_order_lines(of("order_items"), 3, keep=keep), lookup).select(
        F.lit("order_count").alias("metric"), F.col("order_id").alias("item"), "day", "late", "money")
    return registrations.unionByName(logins).unionByName(orders).groupBy("metric", "item", "day", "late").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("money").cast(MONEY).alias("money"))


def day_totals(lines: DataFrame) -> DataFrame:
    """Totals per day and metric, without the late records and with them."""
    on_time = ~F.col("late")
    items = lines.groupBy("day", "metric", "item").agg(
        F.bool_or(on_time).alias("closed"), F.sum("lines").alias("lines"), F.coalesce(F.sum(F.when(F.col("late"), F.col("lines"))), F.lit(0)).alias("late"),
        F.sum("money").alias("money"), F.coalesce(F.sum(F.when(on_time, F.col("money"))), F.lit(0)).alias("closed_money"))
    sums = items.groupBy("day", "metric").agg(
        F.sum("late").alias("late"), F.count_if("closed").alias("closed_items"), F.count(F.lit(1)).alias("items"), F.sum("lines").alias("lines"),
        F.sum("closed_money").alias("closed_money"), F.sum("money").alias("money"))
    value = lambda metric, closed, final: F.struct(metric.alias("metric"), closed.cast("double").alias("closed_value"), final.cast("double").alias("final_value"))
    col = F.col
    counted = value(col("metric"), col("closed_items"), col("items"))
    rows = (F.when(col("metric") == "regCnt", F.array(value(col("metric"), col("lines") - col("late"), col("lines"))))
             .when(col("metric") == "order_count", F.array(counted, value(F.lit("money_sum"), col("closed_money"), col("money")))).otherwise(F.array(counted)))
    return sums.select("day", col("late").alias("late_records"), F.explode(rows).alias("r")).select("r.metric", "late_records", "r.closed_value", "r.final_value", "day")


def run_day_totals(spark: SparkSession, job: StreamJob, feed: DataFrame, prices: DataFrame, trigger: str | None = None,
                   grace_seconds: int = GRACE_SECONDS):
    """``feed`` holds the records of the application log and of orders."""
    lookup = jobs.price_snapshot(prices)

    def write(records: DataFrame, batch_id: int, days: list[int]) -> None:
        job.store.write_batch(closings(records, grace_seconds), "closings", batch_id)
        known = job.store.read(spark, "closings", CLOSINGS)
        job.store.write_batch(accepted_lines(mark_late(records, known), lookup), "day_lines", batch_id)
        job.store.replace_days(day_totals(job.store.read(spark, "day_lines", LINES, days)), "day_totals")
    return job.start_counting(feed, write, trigger)


def read_day_totals(spark: SparkSession, store: ReportStore) -> DataFrame:
    return store.read_days(spark, "day_totals", TOTALS).select(F.col("day").alias("date"), "metric", "late_records", "closed_value", "final_value")


def late_record_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live reports' day totals as they closed and as late records have
    corrected them."""
    job = StreamJob(spark, "late_record_corrections", data_dir)
    feed = stream_feed(spark, feed_files(data_dir, "app_feed")).unionByName(stream_feed(spark, feed_files(data_dir, "order_feed")))
    run_day_totals(spark, job, feed, read_table(spark, data_dir, "product_prices")).awaitTermination()
    return read_day_totals(spark, job.store)


# ------------------------------------------------------------ reference SQL
LATE_RECORD_CORRECTIONS_SQL = f"""
WITH f AS (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM app_feed
           UNION ALL SELECT DISTINCT topic, partition, "offset", timestamp, value FROM order_feed),
r AS (SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS day,
             max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest,
             {jobs._TOKENS} AS t, {jobs._FIELDS} AS f FROM f),
l AS (SELECT *, coalesce(timezone('UTC', newest) >= day + INTERVAL 27 HOUR, false) AS late FROM r),
p AS (SELECT productid, sum(CAST(price AS DECIMAL(38,2))) AS s FROM product_prices GROUP BY 1),
a AS (SELECT 'regCnt' AS metric, day, late, CAST("offset" AS VARCHAR) || '/' || partition AS item, 0 AS money FROM l
      WHERE topic = 'user_register' AND len(t) = 17 AND upper(t[9]) <> 'ERROR'
      UNION ALL SELECT 'dau', day, late, t[15], 0 FROM l
      WHERE topic = 'user_login' AND len(t) = 16 AND upper(t[9]) <> 'ERROR' AND upper(t[11]) = 'LOGIN'
      UNION ALL SELECT 'order_count', day, late, f[1], coalesce(s, 0) FROM l LEFT JOIN p ON productid = f[2]
      WHERE topic = 'order_items' AND len(f) >= 3)
SELECT CAST(strftime(day, '%Y%m%d') AS BIGINT) AS date, metric, CAST(count(*) FILTER (late) AS BIGINT) AS late_records,
       CAST(count(DISTINCT item) FILTER (NOT late) AS DOUBLE) AS closed_value, CAST(count(DISTINCT item) AS DOUBLE) AS final_value
FROM a GROUP BY 1, 2
UNION ALL SELECT CAST(strftime(day, '%Y%m%d') AS BIGINT), 'money_sum', CAST(count(*) FILTER (late) AS BIGINT),
       CAST(coalesce(sum(money) FILTER (NOT late), 0) AS DOUBLE), CAST(sum(money) AS DOUBLE) FROM a WHERE metric = 'order_count' GROUP BY 1
"""
