"""Stored live reports: order of arrival, late records, merged files, export."""

import datetime as dt
import json

import pytest

from cartpulse.plans import dashboard
from cartpulse.sources.compaction import merge_closed_days, partition_files
from cartpulse.sources.feeds import stream_feed
from cartpulse.sources.schemas import FEED
from cartpulse.streaming import clients, corrections, documents
from cartpulse.streaming import jobs as J
from cartpulse.streaming.runner import StreamJob

# made-up records
LOGIN = "2024-01-01 00:00:07,179 - app.py[line:42] INFO action:login result:ok user:{} end"


def order(offset, order_id, at, product="31"):
    return None, f"{order_id},{product},1", "order_items", 0, offset, at


def client(offset, topic, who, name, at):
    return None, f"{who},{name}", topic, 0, offset, at


def login(offset, user, at):
    return None, LOGIN.format(user), "user_login", 0, offset, at


def at(day, hour=12, second=0):
    return dt.datetime(2024, 1, day, hour, 0, second)


@pytest.fixture
def land(spark, tmp_path):
    """Land one more file of records and return the job and its stream."""
    def add(rows, name="job"):
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        job = StreamJob(spark, name, str(tmp_path), checkpoint=str(tmp_path / f"ck-{name}"), store_dir=str(tmp_path / f"st-{name}"))
        return job, stream_feed(spark, str(tmp_path / "feed"))
    return add


@pytest.fixture
def prices(spark):
    return spark.createDataFrame([("31", "tea", 2.5, at(1))], "productid string, product_name string, price double, updated_at timestamp")


@pytest.mark.parametrize("clients_first", [True, False])
def test_sales_move_to_the_client_whenever_it_is_named(spark, land, prices, clients_first):
    batches = [[client(0, "order_client", "1", "pc", at(1))], [order(0, "1", at(2)), order(1, "2", at(2))]]
    for rows in batches if clients_first else batches[::-1]:
        job, feed = land(rows)
        clients.run_sales_by_client(spark, job, feed, prices).awaitTermination()
    row = clients.read_sales_by_client(spark, job.store).first()
    assert (row.total_orders, row.pc_count, row.android_count, row.pc_money, row.android_money) == (2, 1, 1, 2.5, 2.5)


def test_logins_count_on_the_client_of_their_time(spark, land):
    batches = [[login(0, "ann", at(1, 10)), login(1, "ann", at(1, 14)), login(2, "bob", at(1, 1))],
               [client(5, "user_client", "ann", "pc", at(1, 12)), client(6, "user_client", "ann", "iOS", at(1, 9))],
               [client(7, "user_client", "bob", "pc", at(1, 2)), login(3, "ann", at(1, 14))]]
    for rows in batches:
        job, feed = land(rows)
        clients.run_active_users_by_client(spark, job, feed).awaitTermination()
    found = {r.platform: r.dau for r in clients.read_active_users_by_client(spark, job.store).collect()}
    assert found == {"iOS": 1, "pc": 1, "android": 1}


def test_a_late_record_corrects_the_stored_reports_of_its_day(spark, land, prices):
    for rows in ([login(0, "ann", at(1, 10)), login(1, "bob", at(1, 20)), order(0, "1", at(1))], [login(2, "cat", at(6))],
                 [login(3, "dan", at(1, 8)), order(1, "2", at(1, 12, 5))]):
        job, feed = land(rows)
        documents.run_report_documents(spark, job, feed, prices).awaitTermination()
    rows = documents.read_report_documents(spark, job.store).collect()
    assert len({(r.metric, r.time) for r in rows}) == len(rows)
    assert {r.time: r.dau for r in rows if r.metric == "today_dau"} == {
        20240101080010: 1, 20240101100010: 2, 20240101200010: 3, 20240106120010: 1}
    assert [(r.order_count, r.money_sum) for r in rows if r.metric == "today_order_count"] == [(2, 5.0)]


def test_totals_of_a_closed_day_are_corrected(spark, land, prices):
    batches = [[order(0, "1", at(1)), order(1, "2", at(2, 2)), order(2, "3", at(1, 23))],  # the first day closes at 3 o'clock
               [order(3, "4", at(2, 4))], [order(4, "1", at(1)), order(5, "5", at(1))], [order(4, "1", at(1))]]
    for rows in batches:
        job, feed = land(rows)
        corrections.run_day_totals(spark, job, feed, prices).awaitTermination()
    found = {(r.date, r.metric): tuple(r)[2:] for r in corrections.read_day_totals(spark, job.store).collect()}
    assert found == {(20240101, "order_count"): (2, 2.0, 3.0), (20240101, "money_sum"): (2, 5.0, 10.0),
                     (20240102, "order_count"): (0, 2.0, 2.0), (20240102, "money_sum"): (0, 5.0, 5.0)}


def test_closed_days_are_merged_and_readers_see_the_same_rows(spark, land):
    keys = ["topic", "day"]
    for k in range(3):
        job, feed = land([order(2 * k, str(k), at(1)), order(2 * k + 1, str(k), at(2))])
        J.run_intake(spark, job, [feed]).awaitTermination()
    table = job.store.path("intake")
    files = lambda: [(r.day.day, r.closed, r.records, r.files) for r in partition_files(spark, table, J.INTAKE_SCHEMA, keys).orderBy("day").collect()]
    began_earlier, rows = J.read_intake(spark, job.store), J.read_intake(spark, job.store).count()
    assert files() == [(1, True, 3, 3), (2, False, 3, 3)]
    assert merge_closed_days(spark, table, J.INTAKE_SCHEMA, keys) == 1 and files() == [(1, True, 3, 1), (2, False, 3, 3)]
    assert merge_closed_days(spark, table, J.INTAKE_SCHEMA, keys) == 0
    assert began_earlier.count() == J.read_intake(spark, job.store).count() == rows

    job, feed = land([order(9, "9", at(1))])  # late
    J.run_intake(spark, job, [feed]).awaitTermination()
    assert files()[0] == (1, True, 4, 2)
    assert merge_closed_days(spark, table, J.INTAKE_SCHEMA, keys) == 1 and files()[0] == (1, True, 4, 1)
    assert {r.offset for r in J.read_intake(spark, job.store).collect()} == {0, 1, 2, 3, 4, 5, 9}


def test_a_large_day_lands_through_several_tasks(spark, land, monkeypatch):
    monkeypatch.setattr(J, "TASK_BYTES", 1000, raising=False)
    rows = [order(n, str(n), at(1)) for n in range(60)] + [order(60, "60", at(2))]
    job, feed = land(rows + rows[:20])  # some are delivered twice
    J.run_intake(spark, job, [feed]).awaitTermination()
    table, keys = job.store.path("intake"), ["topic", "day"]
    parts = lambda: [(r.records, r.files) for r in partition_files(spark, table, J.INTAKE_SCHEMA, keys).orderBy("day").collect()]
    (records, files), small = parts()
    assert records == 60 and files > 4 and small == (1, 1)
    assert merge_closed_days(spark, table, J.INTAKE_SCHEMA, keys) == 1 and parts() == [(60, 1), (1, 1)]


def test_stored_reports_are_merged_too(spark, land, prices):
    for k in range(3):
        job, feed = land([order(2 * k, str(k), at(1)), order(2 * k + 1, str(k), at(2))])
        J.run_order_totals(spark, job, feed, prices).awaitTermination()
    before = J.read_order_totals(spark, job.store).collect()
    assert job.store.merge_closed_days(spark, "today_order_count", J.ORDERS) == 1
    assert sorted(J.read_order_totals(spark, job.store).collect()) == sorted(before) and len(before) == 2
    assert J.read_order_totals(spark, job.store, [20240101]).first().order_count == 3


@pytest.mark.parametrize("sink,options", [("json", {}), ("csv", {"escape": '"', "sep": "\t"})])
def test_an_export_can_be_repeated(spark, tmp_path, sink, options):
    rows = spark.createDataFrame([(at(1, 12, 5), at(1, 12, 10), "web-1", 3.5), (at(1), at(1, 12, 5), None, 1.0)],
                                 "window_start timestamp, window_end timestamp, hostname string, cpuPercent double")
    options = {**options, "path": str(tmp_path / "out")}
    for _ in range(2):
        dashboard.export(dashboard.host_documents(rows, "realtime_cpu", ["cpuPercent"]), sink, options)
    found = spark.read.format(sink).schema("location string, document string").options(**options).load().collect()
    assert {r.location for r in found} == {"realtime_cpu/20240101"} and len(found) == 2
    assert {"hostname": "web-1", "cpuPercent": 3.5, "time": 20240101120010} in [json.loads(r.document) for r in found]
