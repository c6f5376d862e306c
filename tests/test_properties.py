"""Properties of the reports that hold on any data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from cartpulse.plans import daily_reports, logins, orders
from cartpulse.plans.series import live_top_products_series
from cartpulse.streaming import jobs


def test_running_users_never_fall_and_end_at_the_day_total(spark, sf001):
    series = logins.live_active_users_series(spark, sf001)
    w = Window.partitionBy("date").orderBy("window_end")
    drops = series.withColumn("prev", F.lag("dau").over(w)).where(F.col("dau") < F.col("prev")).count()
    assert drops == 0
    last = series.withColumn("r", F.row_number().over(w.orderBy(F.col("window_end").desc()))).where("r = 1")
    final = {r.date: r.dau for r in last.collect()}
    assert final == {r.date: r.dau for r in jobs.live_active_users(spark, sf001).collect()}


def test_top_products_series_ends_at_the_day_leaders(spark, sf001):
    series = live_top_products_series(spark, sf001)
    w = Window.partitionBy("date").orderBy(F.col("window_end").desc())
    last = series.withColumn("r", F.row_number().over(w)).where("r = 1").drop("r", "window_end")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, jobs.live_top_products(spark, sf001).collect()))


def test_platform_columns_add_up(spark, sf001):
    for r in daily_reports.daily_sales_by_client(spark, sf001).collect():
        assert r.pc_count + r.ios_count + r.android_count == r.total_orders
        assert abs(r.pc_money + r.ios_money + r.android_money - r.money_sum) < 1e-6


@pytest.mark.parametrize("job", [daily_reports.daily_sales_by_client, orders.order_integrity_audit,
                                 logins.rolling_weekly_active_users, daily_reports.daily_top_products])
def test_results_do_not_depend_on_partition_count(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(str, job(spark, sf001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(str, job(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
