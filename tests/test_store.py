"""Report stores: a retried micro-batch replaces its documents; readers take
the newest document per key."""

from cartpulse.sources.feeds import spread
from cartpulse.sources.store import ReportStore


def test_retried_batch_replaces_its_documents(spark, tmp_path):
    store = ReportStore(str(tmp_path))
    first = spark.createDataFrame([(20240101, "a", 1), (20240102, "b", 2)], "day bigint, k string, v long")
    store.write_batch(first, "m", 0)
    store.write_batch(first, "m", 0)
    assert store.read(spark, "m").count() == 2
    update = spark.createDataFrame([(20240101, "a", 5)], "day bigint, k string, v long")
    store.write_batch(update, "m", 1)
    store.write_batch(update, "m", 1)
    latest = {r.k: r.v for r in store.latest(spark, "m", ["day", "k"]).collect()}
    assert latest == {"a": 5, "b": 2}
    before = {r.k: r.v for r in store.latest(spark, "m", ["day", "k"], before_batch=1).collect()}
    assert before == {"a": 1, "b": 2}


def test_report_days_are_replaced(spark, tmp_path):
    store = ReportStore(str(tmp_path))
    store.replace_days(spark.createDataFrame([(20240101, 3), (20240102, 4)], "day bigint, n long"), "r")
    store.replace_days(spark.createDataFrame([(20240102, 9)], "day bigint, n long"), "r")
    assert {r.day: r.n for r in store.read(spark, "r").collect()} == {20240101: 3, 20240102: 9}


def test_spread_leaves_split_inputs_alone(spark):
    wide = spark.range(0, 1000, numPartitions=300)
    assert spread(wide).rdd.getNumPartitions() == 300
    narrow = spark.range(0, 1000, numPartitions=1)
    assert spread(narrow).rdd.getNumPartitions() > 1
