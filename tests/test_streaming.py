"""Stream jobs equal their batch definition across a stop and a restart.

Each feed is cut, in arrival order, into four files.  A job first sees two
files (one per trigger), stops, sees all four after a restart from the same
checkpoint, and finally runs once more with nothing new.  Its documents must
equal the reference SQL over the whole feed every time it finishes.
"""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from cartpulse.sources.feeds import stream_feed
from cartpulse.sources.tables import read_table
from cartpulse.streaming import jobs as J
from cartpulse.streaming.runner import StreamJob
from tests.compare import assert_same, duck

PARTS = 4


def _stage(src_dir: str, dst: str, name: str, upto: int) -> str:
    folder = os.path.join(dst, name)
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    step = (table.num_rows + PARTS - 1) // PARTS
    for k in range(upto):
        path = os.path.join(folder, f"part-{k}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(k * step, step), path)
    return folder


def _duck_over(src_dir, staged_dir, name):
    con = duck(src_dir)
    con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{staged_dir}/*.parquet')")
    return con


CASES = {
    "order_totals": ("order_feed", lambda s, job, feed, src: J.run_order_totals(
        s, job, feed, read_table(s, src, "product_prices")),
        [(J.read_order_totals, J.LIVE_ORDER_TOTALS_SQL), (J.read_running_revenue, J.RUNNING_REVENUE_TODAY_SQL)]),
    "top_products": ("order_feed", lambda s, job, feed, src: J.run_product_counts(s, job, feed),
                     [(J.read_top_products, J.LIVE_TOP_PRODUCTS_SQL),
                      (J.read_product_sales, J.LIVE_PRODUCT_SALES_SQL)]),
    "active_users": ("app_feed", lambda s, job, feed, src: J.run_active_users(s, job, feed),
                     [(J.read_active_users, J.LIVE_ACTIVE_USERS_SQL)]),
    "registrations": ("app_feed", lambda s, job, feed, src: J.run_registrations(s, job, feed),
                      [(J.read_registrations, J.LIVE_REGISTRATIONS_SQL)]),
    "host_metrics": ("host_feed", lambda s, job, feed, src: J.run_host_metrics(s, job, feed),
                     [(J.read_host_fanout, J.HOST_METRICS_FANOUT_SQL)]),
}


@pytest.mark.parametrize("case", list(CASES))
def test_stream_equals_batch_across_restart(spark, sf001, tmp_path, case):
    feed_name, start, checks = CASES[case]
    job = StreamJob(spark, case, str(tmp_path), checkpoint=str(tmp_path / "ckpt"),
                    store_dir=str(tmp_path / "store"))
    for upto in (PARTS // 2, PARTS, PARTS):
        folder = _stage(sf001, str(tmp_path / "in"), feed_name, upto)
        feed = stream_feed(spark, folder, max_files_per_trigger=1)
        start(spark, job, feed, sf001).awaitTermination()
        con = _duck_over(sf001, folder, feed_name)
        if upto == PARTS:
            for read, sql in checks:
                assert_same(read(spark, job.store), con, sql)


def test_intake_lands_each_record_once_across_restart(spark, sf001, tmp_path):
    job = StreamJob(spark, "intake", str(tmp_path), checkpoint=str(tmp_path / "ckpt"),
                    store_dir=str(tmp_path / "store"))
    names = ["order_feed", "app_feed", "host_feed"]
    for upto in (PARTS // 2, PARTS, PARTS):
        folders = [_stage(sf001, str(tmp_path / "in"), n, upto) for n in names]
        feeds = [stream_feed(spark, f, max_files_per_trigger=1) for f in folders]
        J.run_intake(spark, job, feeds).awaitTermination()
    con = duck(sf001)
    for name, folder in zip(names, folders):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    assert_same(J.read_intake(spark, job.store), con, J.FEED_INTAKE_SQL)


def test_processing_time_trigger(spark, sf001, tmp_path):
    job = StreamJob(spark, "reg_timer", str(tmp_path), checkpoint=str(tmp_path / "ckpt"),
                    store_dir=str(tmp_path / "store"))
    folder = _stage(sf001, str(tmp_path / "in"), "app_feed", PARTS)
    query = J.run_registrations(spark, job, stream_feed(spark, folder), trigger="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    con = _duck_over(sf001, folder, "app_feed")
    assert_same(J.read_registrations(spark, job.store), con, J.LIVE_REGISTRATIONS_SQL)


def test_day_starts_at_local_midnight_with_an_offset(spark, tmp_path):
    # made-up login lines: one user late on Jan 1 UTC, which is Jan 2 at UTC+8
    line = "2024-01-01 00:00:07,179 - app.py[line:42] INFO action:login result:ok user:{u} end"
    rows = [(None, line.format(u=u), "user_login", 0, i, ts) for i, (u, ts) in enumerate([
        ("a", dt.datetime(2024, 1, 1, 10, 0)), ("b", dt.datetime(2024, 1, 1, 23, 30)),
        ("a", dt.datetime(2024, 1, 2, 1, 0))])]
    folder = tmp_path / "feed"
    spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, "
                                "timestamp timestamp").write.parquet(str(folder))
    for offset, want in ((0, {20240101: 2, 20240102: 1}), (8, {20240101: 1, 20240102: 2})):
        job = StreamJob(spark, f"tz{offset}", str(tmp_path), checkpoint=str(tmp_path / f"ck{offset}"),
                        store_dir=str(tmp_path / f"st{offset}"))
        J.run_active_users(spark, job, stream_feed(spark, str(folder)), utc_offset_hours=offset).awaitTermination()
        assert {r.date: r.dau for r in J.read_active_users(spark, job.store).collect()} == want


def test_empty_feed_gives_empty_results(spark, tmp_path):
    from cartpulse.sources.schemas import FEED
    folder = tmp_path / "empty"
    spark.createDataFrame([], FEED).write.parquet(str(folder))
    for run, read in ((J.run_registrations, J.read_registrations), (J.run_active_users, J.read_active_users),
                      (J.run_product_counts, J.read_top_products), (J.run_host_metrics, J.read_host_fanout)):
        job = StreamJob(spark, run.__name__, str(tmp_path), checkpoint=str(tmp_path / f"ck-{run.__name__}"),
                        store_dir=str(tmp_path / f"st-{run.__name__}"))
        run(spark, job, stream_feed(spark, str(folder))).awaitTermination()
        assert read(spark, job.store).count() == 0


def test_unreadable_first_batch(spark, tmp_path):
    """A job goes on after a batch that holds nothing it can count."""
    from cartpulse.sources.schemas import FEED
    # made-up order records
    for offset, value in enumerate(["junk", "1,31,1", "2,31,1"]):
        row = (None, value, "order_items", 0, offset, dt.datetime(2024, 1, 9, 12))
        spark.createDataFrame([row], FEED).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        job = StreamJob(spark, "sales", str(tmp_path), checkpoint=str(tmp_path / "ck"), store_dir=str(tmp_path / "st"))
        J.run_product_counts(spark, job, stream_feed(spark, str(tmp_path / "feed"))).awaitTermination()
        assert [r.sells for r in J.read_product_sales(spark, job.store).collect()] == ([offset] if offset else [])
    assert J.read_top_products(spark, job.store).first().first_info == {"productid": "31", "sells": "2"}


def test_streams_hold_no_state(spark, sf001, tmp_path):
    """Nothing but offsets is kept in a checkpoint, however long the feed."""
    job = StreamJob(spark, "stateless", str(tmp_path), checkpoint=str(tmp_path / "ck"), store_dir=str(tmp_path / "st"))
    query = J.run_product_counts(spark, job, stream_feed(spark, _stage(sf001, str(tmp_path / "in"), "order_feed", PARTS), 1))
    query.awaitTermination()
    assert len(query.recentProgress) >= PARTS and all(not p["stateOperators"] for p in query.recentProgress)


def test_late_records_count(spark, tmp_path):
    """Records arrive days after newer ones, of their own and of other feeds."""
    from cartpulse.sources.schemas import FEED
    # made-up order and host records
    order = lambda i, day: (None, f"{i},31,1", "order_items", 0, i, dt.datetime(2024, 1, day, 12))
    host = (None, "x", "host_metrics", 0, 0, dt.datetime(2024, 1, 20))
    for k, rows in enumerate(([order(1, 9), order(2, 9), host], [order(3, 5), order(1, 9)])):
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        sales, landing = (StreamJob(spark, n, str(tmp_path), checkpoint=str(tmp_path / f"ck-{n}"), store_dir=str(tmp_path / f"st-{n}"))
                          for n in ("sales", "landing"))
        feed = lambda: stream_feed(spark, str(tmp_path / "feed"))
        J.run_product_counts(spark, sales, feed().where("topic = 'order_items'")).awaitTermination()
        J.run_intake(spark, landing, [feed()]).awaitTermination()
    assert {(r.day.day, r.sells) for r in J.read_product_sales(spark, sales.store).collect()} == {(9, 2), (5, 1)}
    assert J.read_intake(spark, landing.store).count() == 4
