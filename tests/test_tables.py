"""Jobs that write tables: reruns replace instead of adding copies."""

from pyspark.sql import functions as F

from cartpulse.plans import feed_audits, orders
from cartpulse.sources.tables import read_table


def test_clean_lines_rerun_replaces_days(spark, sf001, tmp_path):
    root = str(tmp_path / "lines")
    first = orders.order_lines_clean(spark, sf001, root).count()
    assert orders.order_lines_clean(spark, sf001, root).count() == first
    quarantined = spark.read.parquet(f"{root}/quarantine")
    units = read_table(spark, sf001, "order_units")
    assert quarantined.count() == units.where(F.col("product_id").isNull()).count()
    # rerun of one day only: the other days stay as they were
    one_day = units.where(F.col("order_date") == "20261010")
    orders.write_clean_lines(one_day, f"{root}/clean", f"{root}/quarantine")
    assert spark.read.parquet(f"{root}/clean").count() == first


def test_quarantine_rerun_adds_no_copies(spark, sf001, tmp_path):
    root = str(tmp_path / "quarantine")
    first = feed_audits.feed_quarantine(spark, sf001, root).count()
    again = feed_audits.feed_quarantine(spark, sf001, root)
    assert again.count() == first
    assert again.select("topic", "partition", "offset").distinct().count() == first


def test_price_history_merge_is_idempotent_and_closes_rows(spark, sf001, tmp_path):
    root = str(tmp_path / "history")
    first = sorted(orders.product_price_history(spark, sf001, root).collect())
    again = sorted(orders.product_price_history(spark, sf001, root).collect())
    assert first == again
    assert spark.read.parquet(root).select("version").distinct().count() == 1
    # a new price written later for one product (made up for the test)
    row = first[0]
    later = spark.createDataFrame([(row.productid, "x", 9.99, None)],
                                  "productid string, product_name string, price double, updated_at timestamp")
    later = later.withColumn("updated_at", F.lit("2030-01-01 00:00:00").cast("timestamp"))
    merged = orders.merge_into_history_table(spark, later, root)
    rows = merged.where(F.col("productid") == row.productid).orderBy("valid_from").collect()
    assert rows[-1].price == 9.99 and rows[-1].is_current and rows[-1].valid_to is None
    assert not rows[-2].is_current and rows[-2].valid_to == rows[-1].valid_from
    assert merged.count() == len(first) + 1


def test_corrected_day_leaves_no_quarantined_line(spark, tmp_path):
    # made-up lines: the second one lacks its product until it is corrected
    schema = "order_id string, product_id string, add_to_cart_order int, reordered int, order_date string"
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    for product in (None, "7"):
        units = spark.createDataFrame([("1", "5", 1, 0, "20240101"), ("1", product, 2, 0, "20240101")], schema)
        orders.write_clean_lines(units, clean, quarantine)
    assert spark.read.parquet(clean).count() == 2
    assert spark.read.schema(schema).parquet(quarantine).count() == 0


def test_quarantine_of_a_clean_feed_is_empty(spark, tmp_path):
    import datetime as dt
    from cartpulse.sources.schemas import FEED
    row = (None, "1,2,3", "order_items", 0, 0, dt.datetime(2024, 1, 1))
    for name in ("order_feed", "app_feed", "host_feed"):
        spark.createDataFrame([row] if name == "order_feed" else [], FEED).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert feed_audits.feed_quarantine(spark, str(tmp_path), str(tmp_path / "table")).count() == 0


def test_catalog_tables_give_the_same_reports(spark, sf001, tmp_path):
    from cartpulse.plans import daily_reports, landing
    counts = landing.landing_catalog_load(spark, sf001, "load_test").collect()
    day = [r for r in counts if r.table_name == "order_units"][0].day
    part = read_table(spark, sf001, "order_units").where(F.col("order_date") == day.strftime("%Y%m%d"))
    landing.load_table(part, "load_test", "order_units", str(tmp_path))
    assert read_table(spark, "catalog:load_test", "order_units").count() == read_table(spark, sf001, "order_units").count()
    reports = [daily_reports.sales_by_client(*[read_table(spark, d, t) for t in ("order_units", "order_heads", "product_prices")])
               for d in (sf001, "catalog:load_test")]
    assert sorted(reports[0].collect()) == sorted(reports[1].collect())


def test_backfilled_documents_are_replaced(spark, sf001, tmp_path):
    import datetime as dt
    from cartpulse.plans.daily_reports import daily_report_documents, nightly_report_run
    store, days = str(tmp_path / "store"), (dt.date(2026, 10, 3), dt.date(2026, 10, 6))
    first = daily_report_documents(spark, sf001, *days, store_dir=store).collect()
    assert len(first) == 16 and {(r.metric, r.date) for r in first} == {(m, d) for m in ("reg", "login", "order_count", "topn_products")
                                                                        for d in (20261003, 20261004, 20261005, 20261006)}
    one = nightly_report_run(spark, sf001, dt.date(2026, 10, 6), store).first()
    again = daily_report_documents(spark, sf001, *days, store_dir=store).collect()
    key = lambda r: (r.metric, r.date)
    assert sorted(first, key=key) == sorted(again, key=key)
    assert [r.regCnt for r in again if r.metric == "reg" and r.date == 20261005] == [one.regCnt]
