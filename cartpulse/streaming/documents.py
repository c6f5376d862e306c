"""Stored reports of the live shop metrics, one for every interval of a day, so
that a dashboard can draw the day's curves.

The job stores what each interval adds, and after every trigger replaces the
reports of the days that it touched.  A late record thereby corrects its own
interval and, for totals since midnight, all later ones of its day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import day_key, time_key, utc_day
from ..operators.parsing import parse_order_lines
from ..operators.ranking import SLOT_NAMES
from ..plans.logins import LIVE_ACTIVE_USERS_SERIES_SQL
from ..plans.series import LIVE_TOP_PRODUCTS_SERIES_SQL, running_leaders
from ..sources.feeds import feed_files, stream_feed
from ..sources.store import ReportStore
from ..sources.tables import read_table
from . import jobs
from .jobs import LIVE_ORDER_TOTALS_SQL, LIVE_REGISTRATIONS_SQL
from .runner import StreamJob

FIELDS = {"regCnt": "bigint", "dau": "bigint", "order_count": "bigint", "money_sum": "double",
          **dict.fromkeys(SLOT_NAMES, "map<string,string>")}
DOCUMENTS = "metric string, time bigint, " + ", ".join(f"{c} {t}" for c, t in FIELDS.items()) + ", day bigint"
UNITS = "window_start timestamp, window_end timestamp, productid string, units bigint, day bigint, batch bigint"


def product_intervals(records: DataFrame, every_seconds: int = 30) -> DataFrame:
    """Units of each product in each interval."""
    lines = parse_order_lines(records.where(F.col("topic") == "order_items"), 2, keep=["timestamp", "day"])
    return lines.groupBy(*jobs.windows(every_seconds), F.col("product_id").alias("productid"), "day").agg(F.count(F.lit(1)).alias("units"))


def users_so_far(logins: DataFrame) -> DataFrame:
    """Distinct users since midnight at the end of each interval with a login."""
    first = logins.groupBy("day", "user_name").agg(F.min("window_end").alias("window_end"))
    new = first.groupBy("day", "window_end").agg(F.count(F.lit(1)).alias("new_users"))
    so_far = Window.partitionBy("day").orderBy("window_end").rowsBetween(Window.unboundedPreceding, 0)
    return (logins.select("day", "window_end").distinct().join(new, ["day", "window_end"], "left")
                  .select("day", "window_end", F.sum(F.coalesce("new_users", F.lit(0))).over(so_far).alias("dau")))


def reports(spark: SparkSession, store: ReportStore, days: list[int]) -> DataFrame:
    """All reports of these days, from what their intervals have added."""
    units = store.read(spark, "today_product_intervals", UNITS, days)
    per_window = units.groupBy(utc_day("window_start").alias("d"), F.col("window_start").alias("ws"), "productid").agg(F.sum("units").alias("n"))
    start_day = day_key(utc_day("window_start")).alias("day")
    parts = {
        "today_reg": jobs.read_registrations(spark, store, days).select("window_end", start_day, "regCnt"),
        "today_dau": users_so_far(store.read(spark, "today_logins", jobs.LOGINS, days)),
        "today_order_count": jobs.read_order_totals(spark, store, days).select("window_end", start_day, "order_count", "money_sum"),
        "today_topn_product": running_leaders(per_window).withColumnRenamed("date", "day"),
    }
    fields = lambda df: [F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in FIELDS.items()]
    return reduce(DataFrame.unionByName, [df.select(F.lit(metric).alias("metric"), time_key("window_end").alias("time"), *fields(df), "day")
                                          for metric, df in parts.items()])


def run_report_documents(spark: SparkSession, job: StreamJob, feed: DataFrame, prices: DataFrame, trigger: str | None = None):
    """``feed`` holds the records of the application log and of orders."""
    lookup = jobs.price_snapshot(prices)

    def write(records: DataFrame, batch_id: int, days: list[int]) -> None:
        for metric, rows in (("today_reg", jobs.registration_counts(records)), ("today_logins", jobs.login_intervals(records)),
                             ("today_order_count", jobs.order_intervals(records, lookup)), ("today_product_intervals", product_intervals(records))):
            job.store.write_batch(rows, metric, batch_id)
        job.store.replace_days(reports(spark, job.store, days), "documents")
    return job.start_counting(feed, write, trigger)


def read_report_documents(spark: SparkSession, store: ReportStore) -> DataFrame:
    stored = store.read_days(spark, "documents", DOCUMENTS)
    return stored.select("metric", F.col("day").alias("date"), "time", *FIELDS)


def live_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored live reports: one per metric and report time."""
    job = StreamJob(spark, "live_report_documents", data_dir)
    feed = stream_feed(spark, feed_files(data_dir, "app_feed")).unionByName(stream_feed(spark, feed_files(data_dir, "order_feed")))
    run_report_documents(spark, job, feed, read_table(spark, data_dir, "product_prices")).awaitTermination()
    return read_report_documents(spark, job.store)


# ------------------------------------------------------------ reference SQL
_SQL_TYPES = {"bigint": "BIGINT", "double": "DOUBLE", "map<string,string>": "MAP(VARCHAR, VARCHAR)"}


def _documents_sql(metric: str, rows: str, end: str, start: str, fields: tuple[str, ...]) -> str:
    values = ", ".join(f'"{c}"' if c in fields else f'CAST(NULL AS {_SQL_TYPES[t]}) AS "{c}"' for c, t in FIELDS.items())
    key = lambda at, form: f"CAST(strftime(timezone('UTC', {at}), '{form}') AS BIGINT)"
    return f"SELECT '{metric}' AS metric, {key(start, '%Y%m%d')} AS date, {key(end, '%Y%m%d%H%M%S')} AS time, {values} FROM ({rows})"


LIVE_REPORT_DOCUMENTS_SQL = "\nUNION ALL\n".join([
    _documents_sql("today_reg", LIVE_REGISTRATIONS_SQL, "window_end", "window_start", ("regCnt",)),
    _documents_sql("today_dau", LIVE_ACTIVE_USERS_SERIES_SQL, "window_end", "window_end - INTERVAL 10 SECOND", ("dau",)),
    _documents_sql("today_order_count", LIVE_ORDER_TOTALS_SQL, "window_end", "window_start", ("order_count", "money_sum")),
    _documents_sql("today_topn_product", LIVE_TOP_PRODUCTS_SERIES_SQL, "window_end", "window_end - INTERVAL 30 SECOND", SLOT_NAMES)])
