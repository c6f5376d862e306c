"""Small operators: level filter, family split, time keys, dimension reads,
and the one-batch intake writer."""

import datetime as dt

from pyspark.sql import functions as F

from cartpulse.functions.time import day_key, floor_to, time_key, utc_day
from cartpulse.operators.parsing import filter_info_level, parse_host_metrics, split_metric_families
from cartpulse.plans import feed_audits
from cartpulse.sources.tables import relative_day, scan_dimension


def test_info_filter_is_case_sensitive(spark):
    df = spark.createDataFrame([("INFO",), ("info",), ("WARN",), (None,)], "log_level string")
    assert [r.log_level for r in filter_info_level(df).collect()] == ["INFO"]


def test_family_split(spark):
    # made-up host metric lines
    rows = [("h", "10:00:01 AM all 12.5 0 0 0 0 0", "t", 0, 0, dt.datetime(2024, 1, 1)),
            ("h", "10:00:01 AM 9 4 5 x x", "t", 0, 1, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, "
                                     "timestamp timestamp")
    parts = split_metric_families(parse_host_metrics(df))
    assert parts["cpu"].count() == 1 and parts["disk"].count() == 1 and parts["memory"].count() == 0
    assert "cpu_percent" in parts["cpu"].columns and "tps" not in parts["cpu"].columns


def test_time_keys(spark):
    ts = dt.datetime(2026, 10, 5, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    row = spark.createDataFrame([(ts,)], "ts timestamp").select(
        day_key(utc_day("ts")).alias("d"), time_key("ts").alias("t"), floor_to("ts", 30).alias("w")).first()
    assert row.d == 20261005 and row.t == 20261005235959
    assert relative_day("2026-10-20", -1) == dt.date(2026, 10, 19)
    assert relative_day("20260301", -1) == dt.date(2026, 2, 28)


def test_dimension_read(spark, sf001):
    prices = scan_dimension(spark, sf001, "product_prices", ["productid", "price"])
    assert prices.columns == ["productid", "price"] and prices.count() > 0


def test_intake_backfill_writer(spark, sf001, tmp_path):
    path = str(tmp_path / "intake")
    records = feed_audits.all_records(spark, sf001)
    feed_audits.write_intake(records, path)
    feed_audits.write_intake(records, path)
    written = spark.read.parquet(path)
    assert written.count() == feed_audits.feed_intake_backfill(spark, sf001).count()
    assert written.select("topic", "partition", "offset").distinct().count() == written.count()
    assert set(r.topic for r in written.select("topic").distinct().collect()) == {
        "order_items", "user_login", "user_register", "host_metrics"}
    assert written.where(F.col("day").isNull()).count() == 0


def test_kafka_reader_needs_the_connector(spark):
    import pytest
    from pyspark.errors import AnalysisException

    from cartpulse.sources.feeds import kafka_feed
    try:
        df = kafka_feed(spark, "localhost:9", "order_items")
    except AnalysisException as exc:
        assert "kafka" in str(exc).lower()
    else:
        assert df.columns == ["key", "value", "topic", "partition", "offset", "timestamp"]
        pytest.skip("the Kafka connector is installed")
