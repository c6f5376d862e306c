"""Deliver report documents to the dashboard, as JSON through any data source
that Spark can write to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import day_key, time_key, utc_day
from ..operators.ranking import SLOT_NAMES
from ..session import scoped_dir
from ..streaming import jobs
from ..streaming.documents import live_report_documents
from .daily_reports import SALES_COUNTS, SALES_SUMS, daily_report_documents

# Fields of each metric's document, and the name under which it has its day or time.
NIGHTLY = {"reg": (["regCnt"], "date"), "login": (["dau"], "date"), "order_count": ([*SALES_COUNTS, *SALES_SUMS], "order_date"),
           "topn_products": ([*SLOT_NAMES], "date")}
LIVE = {"today_reg": (["regCnt"], "date", "date"), "today_dau": (["dau"], "time", "time"),
        "today_order_count": (["order_count", "money_sum"], "order_date", "date"), "today_topn_product": ([*SLOT_NAMES], "date", "time")}


def documents(rows: DataFrame, location: F.Column, fields: list[str], when: F.Column) -> DataFrame:
    return rows.select(location.alias("location"), F.to_json(F.struct(*fields, when)).alias("document"))


def nightly_documents(stored: DataFrame) -> DataFrame:
    """Documents of the stored nightly reports, at DAY/METRIC."""
    return reduce(DataFrame.unionAll, [
        documents(stored.where(F.col("metric") == metric), F.concat_ws("/", F.col("date").cast("string"), "metric"), fields, F.col("date").alias(name))
        for metric, (fields, name) in NIGHTLY.items()])


def live_documents(stored: DataFrame) -> DataFrame:
    """Documents of the stored live reports, at METRIC/DAY."""
    return reduce(DataFrame.unionAll, [
        documents(stored.where(F.col("metric") == metric), F.concat_ws("/", "metric", F.col("date").cast("string")), fields, F.col(key).alias(name))
        for metric, (fields, name, key) in LIVE.items()])


def host_documents(means: DataFrame, metric: str, fields: list[str]) -> DataFrame:
    """Documents of a host metric's interval means, at METRIC/DAY."""
    location = F.concat_ws("/", F.lit(metric), day_key(utc_day("window_start")).cast("string"))
    return documents(means, location, ["hostname", *fields], time_key("window_end").alias("time"))


def export(rows: DataFrame, sink: str, options: dict[str, str]) -> None:
    """Write documents through the data source named ``sink`` (json, csv, jdbc
    or any connector on the classpath) with its options.  What an earlier export
    left at the same place is replaced."""
    rows.write.format(sink).options(**options).mode("overwrite").save()


def dashboard_document_export(spark: SparkSession, data_dir: str, sink: str = "json", options: dict[str, str] | None = None) -> DataFrame:
    """Export every nightly, live and host report; returns what the sink holds.
    By default, JSON files under the shared folder."""
    options = options or {"path": scoped_dir(spark, "export", "dashboard", data_dir)}
    hosts = jobs.host_monitor(spark, data_dir).store
    rows = [nightly_documents(daily_report_documents(spark, data_dir)), live_documents(live_report_documents(spark, data_dir)),
            *[host_documents(jobs.read_host_metric(spark, hosts, family), metric, fields) for family, (metric, fields) in jobs.HOST_METRICS.items()]]
    export(reduce(DataFrame.unionAll, rows), sink, options)
    return spark.read.format(sink).schema("location string, document string").options(**options).load()
