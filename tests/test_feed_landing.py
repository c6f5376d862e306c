"""Nightly reports from the feeds: reruns and late records."""

import datetime as dt

from pyspark.sql import functions as F

from cartpulse.functions.time import day_key, utc_day
from cartpulse.plans.feed_landing import nightly_reports_from_feeds
from cartpulse.sources.schemas import TABLES
from cartpulse.sources.tables import read_table

FEEDS = ("app_feed", "order_feed", "client_feed", "product_prices")


def by_day(df):
    return {r.date: r.asDict() for r in df.collect()}


def test_late_record_changes_its_own_day_only(spark, odd, tmp_path):
    for name in FEEDS:
        read_table(spark, odd, name).write.parquet(f"{tmp_path}/{name}.parquet")
    first = by_day(nightly_reports_from_feeds(spark, str(tmp_path)))
    assert first and first == by_day(nightly_reports_from_feeds(spark, str(tmp_path)))
    feed = read_table(spark, odd, "client_feed")
    late = feed.agg(F.min("timestamp").alias("timestamp"))
    day = late.select(day_key(utc_day("timestamp"))).first()[0]
    # a made-up order with its client, delivered after everything else
    for name, topic, value in (("order_feed", "order_items", "late-order,late-product,1"), ("client_feed", "order_client", "late-order,pc")):
        record = late.select(F.lit(None).cast("string").alias("key"), F.lit(value).alias("value"), F.lit(topic).alias("topic"),
                             F.lit(0).alias("partition"), F.lit(1 << 40).alias("offset"), "timestamp")
        record.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    after = by_day(nightly_reports_from_feeds(spark, str(tmp_path)))
    assert after.pop(day)["pc_count"] == first.pop(day)["pc_count"] + 1
    assert after == first


def test_no_records(spark, odd, tmp_path):
    for name in FEEDS:
        read_table(spark, odd, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert nightly_reports_from_feeds(spark, str(tmp_path)).count() == 0


def test_days_are_made_distinct_before_they_are_joined(spark, tmp_path):
    noon = dt.datetime(2024, 1, 1, 12)
    # made-up records
    records = {"app_feed": [], "order_feed": [(None, "1,31,1", "order_items", 0, 0, noon)], "client_feed": [(None, "1,pc", "order_client", 0, 0, noon)],
               "product_prices": [("31", "tea", 2.5, noon)]}
    for name, rows in records.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    reports = nightly_reports_from_feeds(spark, str(tmp_path))
    assert [(r.date, r.pc_count, r.pc_money) for r in reports.collect()] == [(20240101, 1, 2.5)]
    assert "Aggregate" in reports._jdf.queryExecution().optimizedPlan().toString().partition("LeftSemi")[2]
