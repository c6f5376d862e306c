"""Shared aggregates on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from cartpulse.operators.aggregates import (count_distinct_rows, count_rows, distinct_orders,
                                            fill_empty_periods, mean_by_host, orders_by_client,
                                            product_sales, revenue, revenue_by_client)
from cartpulse.operators.parsing import classify_client, project_columns


def test_counts_and_distinct_rows_with_nulls(spark):
    df = spark.createDataFrame([("d1", None, "INFO"), ("d1", None, "INFO"), ("d1", "u", "INFO"),
                                ("d1", "u", "WARN"), ("d2", "v", "WARN")], "d string, u string, lvl string")
    info = F.col("lvl") == "INFO"
    assert {r.d: r.n for r in count_rows(df, ["d"], info).collect()} == {"d1": 3, "d2": 0}
    assert {r.d: r.n for r in count_distinct_rows(df, ["d"], info).collect()} == {"d1": 2, "d2": 0}
    assert {r.d: r.n for r in count_distinct_rows(df, ["d"]).collect()} == {"d1": 3, "d2": 1}


def test_clients_orders_and_revenue(spark):
    lines = spark.createDataFrame(
        [("1", "pc", 10.0), ("1", "pc", 2.5), ("2", "ios", 2.5), ("3", None, None), ("4", "iOS", 0.1)],
        "order_id string, client string, price double").withColumn("d", F.lit("x"))
    orders = classify_client(lines.select("d", "order_id", "client").distinct())
    row = orders_by_client(orders, ["d"]).first()
    assert (row.total_orders, row.pc_count, row.ios_count, row.android_count) == (4, 1, 1, 2)
    money = revenue_by_client(lines, ["d"]).first()
    assert (float(money.money_sum), float(money.pc_money), float(money.ios_money),
            float(money.android_money)) == (15.1, 12.5, 0.1, 2.5)
    assert float(revenue(lines, ["d"]).first().money_sum) == 15.1
    assert distinct_orders(lines, ["d"]).first().orders == 4
    renamed = project_columns(lines, {"id": "order_id", "platform_raw": "client"})
    assert renamed.columns == ["id", "platform_raw"]


def test_product_sales_and_host_means(spark):
    lines = spark.createDataFrame([("a", "o1"), ("a", "o1"), ("a", None), ("b", "o2")],
                                  "product_id string, order_id string").withColumn("d", F.lit(1))
    assert {r.product_id: r.sells for r in product_sales(lines, ["d"]).collect()} == {"a": 2, "b": 1}
    hosts = spark.createDataFrame([("h", 1.0), ("h", 3.0), (None, 5.0)], "hostname string, cpu double")
    got = {r.hostname: r.cpu for r in mean_by_host(hosts, ["cpu"], []).collect()}
    assert got == {"h": 2.0, None: 5.0}


def test_fill_empty_periods(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
    spine = spark.createDataFrame([(d,) for d in days], "day date")
    result = spark.createDataFrame([(days[0], 5), (days[2], 7)], "day date, n long")
    zero = {r.day: r.n for r in fill_empty_periods(result, spine, "day", ["n"]).collect()}
    assert zero == {days[0]: 5, days[1]: 0, days[2]: 7, days[3]: 0}
    last = {r.day: r.n for r in fill_empty_periods(result, spine, "day", ["n"], mode="last").collect()}
    assert last == {days[0]: 5, days[1]: 5, days[2]: 7, days[3]: 7}
