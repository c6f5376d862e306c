"""Nightly reports on a hand-built day (values made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartpulse.plans import daily_reports as d
from cartpulse.sources.store import ReportStore

DAY = "20240115"


@pytest.fixture(scope="module")
def shop(spark):
    prices = spark.createDataFrame([("A", "a", 10.0, None), ("B", "b", 2.5, None)],
                                   "productid string, product_name string, price double, updated_at timestamp")
    heads = spark.createDataFrame(
        [("1", "u1", "pc", None, DAY), ("2", "u2", "ios", None, DAY), ("3", "u3", None, None, DAY),
         ("4", "u4", "iOS", None, DAY)],
        "order_id string, user_name string, client string, order_ts timestamp, order_date string")
    units = spark.createDataFrame(
        [("1", "A", 1, 0, DAY), ("1", "A", 2, 0, DAY), ("1", "B", 3, 0, DAY), ("2", "B", 1, 0, DAY),
         ("3", "Z", 1, 0, DAY), ("5", "B", 1, 0, DAY)],
        "order_id string, product_id string, add_to_cart_order int, reordered int, order_date string")
    return units, heads, prices


def test_sales_by_client(shop):
    units, heads, prices = shop
    row = d.sales_by_client(units, heads, prices, DAY).collect()[0]
    assert (row.total_orders, row.pc_count, row.ios_count, row.android_count) == (3, 1, 0, 2)
    assert (row.money_sum, row.pc_money, row.ios_money, row.android_money) == (25.0, 22.5, 0.0, 2.5)


def test_top_products_padding(shop):
    units, _, _ = shop
    row = d.top_products_per_day(units, DAY).collect()[0]
    assert row.first_info == {"product_id": "B", "sells": "3"}
    assert row.second_info == {"product_id": "A", "sells": "2"}
    assert row.third_info == {"product_id": "Z", "sells": "1"}
    only_two = d.top_products_per_day(units.where(F.col("order_id") == "2"), DAY).collect()[0]
    assert only_two.first_info == {"product_id": "B", "sells": "1"}
    assert only_two.second_info == only_two.third_info == {"product_id": "", "sells": "0"}


def test_nightly_run_is_idempotent_and_fills_empty_days(spark, sf001, tmp_path):
    store_dir = str(tmp_path / "store")
    first = d.nightly_report_run(spark, sf001, dt.date(2026, 10, 20), store_dir).collect()
    again = d.nightly_report_run(spark, sf001, "2026-10-20", store_dir).collect()
    assert first == again and len(first) == 1 and first[0].date == 20261019
    store = ReportStore(store_dir)
    assert store.read(spark, "reg").where("day = 20261019").count() == 1
    empty = d.nightly_report_run(spark, sf001, dt.date(2030, 1, 1), store_dir).collect()[0]
    assert empty.date == 20291231 and empty.regCnt == 0 and empty.total_orders == 0
    assert empty.money_sum == 0.0 and empty.first_info == {"product_id": "", "sells": "0"}
    assert store.read(spark, "reg").select("day").distinct().count() == 2


def test_single_day_reads_only_its_partition(spark, sf001):
    from cartpulse.sources.tables import read_table
    plan = d.registrations_per_day(read_table(spark, sf001, "reg_log"), DAY)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(reg_time), EqualTo(reg_time,20240115)]" in plan
