"""Nightly reports for days that only the message feeds hold: land the reports'
daily tables from the feeds, then run the reports on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..session import scoped_dir
from ..sources.feeds import distinct_records
from ..sources.schemas import TABLES
from ..sources.store import ReportStore
from ..sources.tables import CATALOG, day_number, read_table
from .daily_reports import (_SALES_BODY, SALES_COUNTS, SALES_SUMS, landed_days, publish_between, read_nightly)
from .feed_audits import DUCK_FIELDS, order_feed_lines
from .landing import PARTITIONS, load_table
from .logins import DUCK_TOKENS, login_lines, registration_lines


def order_clients(client_feed: DataFrame) -> DataFrame:
    """(order_id, client, timestamp): the orders' clients that the feed names.
    An empty client is null, and lines without a comma are dropped."""
    records = distinct_records(client_feed.where((F.col("topic") == "order_client") & F.contains("value", F.lit(","))))
    fields = F.split("value", ",")
    return records.select(fields[0].alias("order_id"), F.nullif(fields[1], F.lit("")).alias("client"), "timestamp")


def tables_from_feeds(app_feed: DataFrame, order_feed: DataFrame, client_feed: DataFrame) -> dict[str, DataFrame]:
    """The four daily tables of the nightly reports.  A record lands once, on the
    UTC day of its own time; columns that the feeds don't tell are null."""
    def landed(name: str, rows: DataFrame, **columns: Column | str) -> DataFrame:
        columns[PARTITIONS[name]] = F.date_format(utc_day("timestamp"), "yyyyMMdd")
        value = lambda c: F.col(columns[c]) if isinstance(columns.get(c), str) else columns.get(c, F.lit(None))
        return rows.select(*[value(f.name).try_cast(f.dataType).alias(f.name) for f in TABLES[name]])

    return {
        "reg_log": landed("reg_log", registration_lines(app_feed), reg_ts="timestamp", user_name="user_name", log_level="log_level"),
        "login_log": landed("login_log", login_lines(app_feed), login_ts="timestamp", user_name="user_name", log_level="log_level", action="action"),
        "order_units": landed("order_units", order_feed_lines(order_feed), order_id="order_id", product_id="product_id",
                              add_to_cart_order="add_to_cart_order"),
        "order_heads": landed("order_heads", order_clients(client_feed), order_id="order_id", client="client", order_ts="timestamp"),
    }


def nightly_reports_from_feeds(spark: SparkSession, data_dir: str, schema: str | None = None) -> DataFrame:
    """Land the feeds in catalog tables partitioned by day, run the nightly
    reports on every day these hold, and return the documents, a row per day.

    A rerun replaces the days that the feeds hold, tables and documents alike,
    so a late record changes its own day only.  Without a ``schema``, each data
    folder has its own.
    """
    root = scoped_dir(spark, "tables", "from_feeds", data_dir, schema or "")
    schema = schema or root.rpartition("/")[2].replace("-", "_")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    feeds = [read_table(spark, data_dir, f) for f in ("app_feed", "order_feed", "client_feed")]
    for name, rows in (tables_from_feeds(*feeds) | {"product_prices": read_table(spark, data_dir, "product_prices")}).items():
        load_table(rows, schema, name, root)
    tables = CATALOG + schema
    store = ReportStore(scoped_dir(spark, "store", "nightly_from_feeds", data_dir, schema))
    days = landed_days(spark, tables)
    if days is None:
        return spark.createDataFrame([], "date bigint, regCnt bigint, dau bigint, " + ", ".join(
            [f"{c} bigint" for c in SALES_COUNTS] + [f"{c} double" for c in SALES_SUMS]
            + [f"{c}_info map<string,string>" for c in ("first", "second", "third")]))
    publish_between(spark, tables, *days, store)
    # Between the first and the last day there may be some that no table has a row of.
    held = [read_table(spark, tables, name).select(day_number(day).alias("date")) for name, day in PARTITIONS.items() if day]
    held = held[0].unionAll(held[1]).unionAll(held[2]).unionAll(held[3]).distinct()
    return read_nightly(spark, store).join(held, "date", "left_semi")


# ------------------------------------------------------------ reference SQL
_DAY = "strftime(timezone('UTC', timestamp), '%Y%m%d')"
_SLOTS = ", ".join(
    f"""map(['product_id', 'sells'], [coalesce(max(r.product_id) FILTER (r.rank = {n}), ''),
        coalesce(CAST(max(r.sells) FILTER (r.rank = {n}) AS VARCHAR), '0')]) AS {slot}_info"""
    for n, slot in enumerate(("first", "second", "third"), 1))

NIGHTLY_REPORTS_FROM_FEEDS_SQL = f"""
WITH g AS (SELECT topic, timestamp, {_DAY} AS day, {DUCK_TOKENS} AS t
           FROM (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM app_feed)),
reg AS (SELECT day, count(*) FILTER (t[9] = 'INFO') AS n FROM g WHERE topic = 'user_register' AND len(t) = 17 GROUP BY 1),
login AS (SELECT day, count(DISTINCT (timestamp, t[15], t[9], t[11])) FILTER (t[9] = 'INFO') AS n FROM g
          WHERE topic = 'user_login' AND len(t) = 16 GROUP BY 1),
order_units AS (SELECT day AS order_date, f[1] AS order_id, f[2] AS product_id FROM (
    SELECT {_DAY} AS day, {DUCK_FIELDS} AS f FROM (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM order_feed)) WHERE len(f) >= 3),
order_heads AS (SELECT {_DAY} AS order_date, string_split(value, ',')[1] AS order_id, nullif(string_split(value, ',')[2], '') AS client
    FROM (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM client_feed) WHERE topic = 'order_client' AND contains(value, ',')),
{_SALES_BODY},
r AS (SELECT order_date AS day, product_id, count(*) AS sells, row_number() OVER (PARTITION BY order_date ORDER BY count(*) DESC, product_id) AS rank
      FROM order_units WHERE product_id IS NOT NULL GROUP BY 1, 2),
days AS (SELECT day FROM reg UNION SELECT day FROM login UNION SELECT order_date FROM order_units UNION SELECT order_date FROM order_heads),
top AS (SELECT days.day, {_SLOTS} FROM days LEFT JOIN r USING (day) GROUP BY 1)
SELECT CAST(top.day AS BIGINT) AS date, coalesce(reg.n, 0) AS "regCnt", coalesce(login.n, 0) AS dau, coalesce(total_orders, 0) AS total_orders,
       coalesce(pc_count, 0) AS pc_count, coalesce(ios_count, 0) AS ios_count,
       coalesce(total_orders - pc_count - ios_count, 0) AS android_count, CAST(coalesce(m, 0) AS DOUBLE) AS money_sum,
       CAST(coalesce(m_pc, 0) AS DOUBLE) AS pc_money, CAST(coalesce(m_ios, 0) AS DOUBLE) AS ios_money,
       CAST(coalesce(m, 0) - coalesce(m_pc, 0) - coalesce(m_ios, 0) AS DOUBLE) AS android_money, first_info, second_info, third_info
FROM top LEFT JOIN reg USING (day) LEFT JOIN login USING (day) LEFT JOIN cnt ON cnt.order_date = top.day LEFT JOIN mon ON mon.order_date = top.day
"""
