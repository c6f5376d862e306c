"""The nightly reports: registrations, active users, sales by client and best
sellers per landed day, and the scheduled run that publishes all four.

Every plan takes ``day=None``: one day reads only that day's partitions (the
filter is pushed into the scan), ``None`` computes every day in one pass.
Each report is one Spark plan with a single action; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.shop import is_info
from ..operators.aggregates import count_distinct_rows, count_rows, fill_empty_periods
from ..operators.joins import MONEY, price_lookup, with_price
from ..operators.ranking import SLOT_NAMES, top_k, top_k_slots
from ..session import scoped_dir
from ..sources.store import ReportStore
from ..sources.tables import day_number, day_of_partition, day_string, read_table, relative_day, scan_day


# ------------------------------------------------------------ registrations
def registrations_per_day(reg_log: DataFrame, day=None) -> DataFrame:
    """(date, regCnt): rows at level exactly 'INFO' per reg_time partition.
    Repeated rows count each time; a day without INFO rows gets 0."""
    df = scan_day(reg_log, "reg_time", day)
    return (count_rows(df, ["reg_time"], is_info("log_level"), "regCnt")
            .select(day_number("reg_time").alias("date"), "regCnt"))


def registrations_filled(reg_log: DataFrame) -> DataFrame:
    """Registrations over every calendar day from the first to the last
    partition, 0 where a day has no INFO row or no partition at all."""
    days = reg_log.select(day_of_partition("reg_time").alias("d"), "log_level")
    counts = count_rows(days, ["d"], is_info("log_level"), "regCnt")
    spine = (days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
                 .where(F.col("lo").isNotNull())
                 .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d")))
    return (fill_empty_periods(counts, spine, "d", ["regCnt"])
            .select(F.date_format("d", "yyyyMMdd").cast("bigint").alias("date"),
                    F.col("regCnt").cast("bigint").alias("regCnt")))


# ------------------------------------------------------------- active users
def active_users_per_day(login_log: DataFrame, day=None, key: str | None = None) -> DataFrame:
    """(date, dau) per login_date among rows at level exactly 'INFO'.

    With ``key=None`` dau counts distinct whole rows (NULL equals NULL), as the
    nightly login report does; ``key="user_name"`` counts distinct names.
    Spark plans the distinct count as an aggregate on (day, value) followed by
    a per-day count, so no day is gathered into one task.
    """
    df = scan_day(login_log, "login_date", day)
    if key is None:
        counts = count_distinct_rows(df, ["login_date"], is_info("log_level"), "dau")
    else:
        counts = df.groupBy("login_date").agg(
            F.count_distinct(F.when(is_info("log_level"), F.col(key))).alias("dau"))
    return counts.select(day_number("login_date").alias("date"), "dau")


# ------------------------------------------------------------ sales by client
def sales_by_client(units: DataFrame, heads: DataFrame, prices: DataFrame, day=None) -> DataFrame:
    """Distinct orders and revenue per day, split into pc, iOS and the rest.

    Within a day, lines pair with every header row of the same order.  Each
    side is first reduced to one row per order: the lines to their summed
    prices, the headers to their row counts per client.  Revenue of a pair
    multiplies out as line money times header rows, so the pair join itself
    is never materialised.  The full outer join keeps days that only one
    table holds.
    """
    lines = scan_day(units, "order_date", day).select("order_date", "order_id", "product_id")
    hdrs = scan_day(heads, "order_date", day).select("order_date", "order_id", "client")

    per_product = lines.groupBy("order_date", "order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    line_money = (with_price(per_product, price_lookup(prices))
                  .groupBy("order_date", "order_id")
                  .agg(F.sum(F.col("money") * F.col("n").cast("decimal(20,0)")).cast(MONEY)
                        .alias("line_money")))
    per_order = (hdrs.groupBy("order_date", "order_id")
                     .agg(F.count(F.lit(1)).alias("n_heads"),
                          F.count_if(F.col("client") == "pc").alias("n_pc"),
                          F.count_if(F.col("client") == "iOS").alias("n_ios"),
                          F.min("client").alias("client")))
    both = line_money.join(per_order, ["order_date", "order_id"], "full")
    matched = F.col("line_money").isNotNull() & F.col("n_heads").isNotNull()

    def money(weight: str):
        return F.coalesce(F.sum(F.when(matched, F.col("line_money") * F.col(weight).cast("decimal(20,0)"))),
                          F.lit(0)).cast(MONEY)

    agg = both.groupBy("order_date").agg(
        F.count_if(matched).alias("total_orders"),
        F.count_if(matched & (F.col("client") == "pc")).alias("pc_count"),
        F.count_if(matched & (F.col("client") == "iOS")).alias("ios_count"),
        money("n_heads").alias("m_all"), money("n_pc").alias("m_pc"), money("n_ios").alias("m_ios"))
    return agg.select(
        day_number("order_date").alias("order_date"),
        "total_orders", "pc_count", "ios_count",
        (F.col("total_orders") - F.col("pc_count") - F.col("ios_count")).alias("android_count"),
        F.col("m_all").cast("double").alias("money_sum"),
        F.col("m_pc").cast("double").alias("pc_money"),
        F.col("m_ios").cast("double").alias("ios_money"),
        (F.col("m_all") - F.col("m_pc") - F.col("m_ios")).cast("double").alias("android_money"))


# --------------------------------------------------------------- best sellers
def product_sales_per_day(units: DataFrame, day=None) -> DataFrame:
    """(order_date, product_id, sells): one row is one unit; NULL ids kept."""
    return (scan_day(units, "order_date", day)
            .groupBy("order_date", "product_id").agg(F.count(F.lit(1)).alias("sells")))


def ranked_products(units: DataFrame, day=None, n: int = 3) -> DataFrame:
    """(order_date, rank, product_id, sells) for ranks 1..n per day: sells
    descending, then product id ascending in binary order; NULL ids skipped."""
    counts = product_sales_per_day(units, day).where(F.col("product_id").isNotNull())
    return top_k(counts, ["order_date"], [F.col("sells").desc(), F.col("product_id").asc()], n)


def top_products_per_day(units: DataFrame, day=None, n: int = 3) -> DataFrame:
    """(date, first_info, second_info, third_info) per order_date, padded."""
    counts = product_sales_per_day(units, day)
    ranked = top_k(counts.where(F.col("product_id").isNotNull()), ["order_date"],
                   [F.col("sells").desc(), F.col("product_id").asc()], n)
    days = counts.select("order_date").distinct()
    slots = top_k_slots(ranked.unionByName(days, allowMissingColumns=True),
                        ["order_date"], "product_id", "sells", "product_id", n)
    return slots.select(day_number("order_date").alias("date"), *slots.columns[1:])


def product_sales_days(units: DataFrame) -> DataFrame:
    """(day, product_id, sells) with day as a date and NULL ids dropped."""
    return (product_sales_per_day(units).where(F.col("product_id").isNotNull())
            .select(day_of_partition("order_date").alias("day"), "product_id", "sells"))


# ----------------------------------------------------------------- jobs
def stored(spark: SparkSession, data_dir: str, metric: str, report: DataFrame, date_col: str = "date") -> DataFrame:
    """Write one document per day under ``metric``, replacing earlier ones of
    these days, and return the documents from the store."""
    store = ReportStore(scoped_dir(spark, "store", "daily", data_dir))
    report = report.checkpoint()
    days = [r[0] for r in report.select(date_col).collect()]  # one row per landed day
    if not days:
        return report
    store.replace_days(report.withColumn("day", F.col(date_col)), metric)
    return store.read(spark, metric).where(F.col("day").isin(days)).select(report.columns)


def daily_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per landed day, as the nightly registration report."""
    return stored(spark, data_dir, "reg", registrations_per_day(read_table(spark, data_dir, "reg_log")))


def daily_registrations_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations over every calendar day of the landed span."""
    return registrations_filled(read_table(spark, data_dir, "reg_log"))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct whole INFO login rows per day, as the nightly login report."""
    return stored(spark, data_dir, "login", active_users_per_day(read_table(spark, data_dir, "login_log")))


def daily_active_users_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user names among INFO login rows per day."""
    return active_users_per_day(read_table(spark, data_dir, "login_log"), key="user_name")


def daily_sales_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per day for pc, iOS and the rest."""
    sales = sales_by_client(read_table(spark, data_dir, "order_units"), read_table(spark, data_dir, "order_heads"),
                            read_table(spark, data_dir, "product_prices"))
    return stored(spark, data_dir, "order_count", sales, "order_date")


def daily_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-selling products per day as padded slot maps."""
    return stored(spark, data_dir, "topn_products", top_products_per_day(read_table(spark, data_dir, "order_units")))


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per product and day."""
    return product_sales_days(read_table(spark, data_dir, "order_units"))


def daily_product_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three products per day as ranked rows."""
    ranked = ranked_products(read_table(spark, data_dir, "order_units"))
    return ranked.select(day_of_partition("order_date").alias("day"),
                         F.col("rank").cast("int").alias("rank"), "product_id", "sells")


# --------------------------------------------------------- the nightly run
NIGHTLY_METRICS = ("reg", "login", "order_count", "topn_products")
SALES_COUNTS = ("total_orders", "pc_count", "ios_count", "android_count")
SALES_SUMS = ("money_sum", "pc_money", "ios_money", "android_money")


def reports_between(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date) -> dict[str, DataFrame]:
    """The four reports of every calendar day from ``first`` to ``last``.

    Only those days' partitions are read.  A day without rows still gives one
    row of zeros and padded slots per report.
    """
    def landed(name: str, day_col: str) -> DataFrame:
        return read_table(spark, data_dir, name).where(F.col(day_col).between(day_string(first), day_string(last)))

    spine = (spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("d"))
                  .select(F.date_format("d", "yyyyMMdd").cast("bigint").alias("date")))
    units = landed("order_units", "order_date")
    sales = sales_by_client(units, landed("order_heads", "order_date"), read_table(spark, data_dir, "product_prices"))
    empty_slot = F.create_map(F.lit("product_id"), F.lit(""), F.lit("sells"), F.lit("0"))
    return {
        "reg": spine.join(registrations_per_day(landed("reg_log", "reg_time")), "date", "left").select(
            "date", F.coalesce("regCnt", F.lit(0)).cast("bigint").alias("regCnt")),
        "login": spine.join(active_users_per_day(landed("login_log", "login_date")), "date", "left").select(
            "date", F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau")),
        "order_count": spine.join(sales.withColumnRenamed("order_date", "date"), "date", "left").select(
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in SALES_COUNTS],
            *[F.coalesce(c, F.lit(0.0)).cast("double").alias(c) for c in SALES_SUMS],
            F.col("date").alias("order_date")),
        "topn_products": spine.join(top_products_per_day(units), "date", "left").select(
            "date", *[F.coalesce(s, empty_slot).alias(s) for s in SLOT_NAMES]),
    }


def publish_between(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date, store: ReportStore) -> None:
    """Write the four documents of every day in the range; a rerun replaces them."""
    for metric, df in reports_between(spark, data_dir, first, last).items():
        store.replace_days(df.withColumn("day", F.col("order_date" if metric == "order_count" else "date")), metric)


def publish_nightly(spark: SparkSession, data_dir: str, as_of, store: ReportStore) -> int:
    """Write the four documents of the day before ``as_of``."""
    day = relative_day(as_of, -1)
    publish_between(spark, data_dir, day, day, store)
    return int(day.strftime("%Y%m%d"))


def read_nightly(spark: SparkSession, store: ReportStore, day_key: int | None = None) -> DataFrame:
    """The published documents of one day (or of every day) joined into one row per day."""
    stored = [store.read(spark, m) for m in NIGHTLY_METRICS]
    parts = [(p if day_key is None else p.where(F.col("day") == day_key)).drop("day") for p in stored]
    reg, login, orders, top = parts
    orders = orders.withColumnRenamed("order_date", "date")
    row = reg.join(login, "date").join(orders, "date").join(top, "date")
    return row.select("date", "regCnt", "dau", "total_orders", "pc_count", "ios_count",
                      "android_count", "money_sum", "pc_money", "ios_money", "android_money",
                      *SLOT_NAMES)


# The replay day of the landed sample: reports cover 2026-10-19.
DEFAULT_AS_OF = dt.date(2026, 10, 20)


def nightly_report_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       store_dir: str | None = None) -> DataFrame:
    """The scheduled nightly entry point: publish the four reports of the day
    before ``as_of`` (never the clock) and return them as one row."""
    store = ReportStore(store_dir or scoped_dir(spark, "store", "nightly", data_dir))
    key = publish_nightly(spark, data_dir, as_of, store)
    return read_nightly(spark, store, key)


def landed_days(spark: SparkSession, data_dir: str) -> tuple[dt.date, dt.date] | None:
    """The earliest and latest partition day of the four landing tables."""
    tables = (("reg_log", "reg_time"), ("login_log", "login_date"), ("order_units", "order_date"), ("order_heads", "order_date"))
    ends = [read_table(spark, data_dir, name).agg(F.min(day_of_partition(c)), F.max(day_of_partition(c))).first() for name, c in tables]
    found = [d for row in ends for d in row if d is not None]
    return (min(found), max(found)) if found else None


def daily_report_documents(spark: SparkSession, data_dir: str, from_day: dt.date | None = None,
                           to_day: dt.date | None = None, store_dir: str | None = None) -> DataFrame:
    """Backfill the nightly reports over a range of days (by default all
    landed ones) and return the stored documents, a row per metric and day."""
    store = ReportStore(store_dir or scoped_dir(spark, "store", "nightly", data_dir))
    range_ = landed_days(spark, data_dir) or (dt.date(1970, 1, 2), dt.date(1970, 1, 1))
    first, last = from_day or range_[0], to_day or range_[1]
    if first <= last:
        publish_between(spark, data_dir, first, last, store)
    fields = (["regCnt"], ["dau"], [*SALES_COUNTS, *SALES_SUMS], [*SLOT_NAMES])
    schema = "date bigint, regCnt bigint, dau bigint, " + ", ".join([f"{c} bigint" for c in SALES_COUNTS] + [f"{c} double" for c in SALES_SUMS]
                                                                    + [f"{c} map<string,string>" for c in SLOT_NAMES])
    result = spark.createDataFrame([], "metric string, " + schema)
    if first > last:
        return result
    ends = [int(day_string(d)) for d in (first, last)]
    for metric, columns in zip(NIGHTLY_METRICS, fields):
        documents = store.read(spark, metric).where(F.col("day").between(*ends))
        result = result.unionByName(documents.select(F.lit(metric).alias("metric"), F.col("day").alias("date"), *columns), allowMissingColumns=True)
    return result


# ------------------------------------------------------------ reference SQL
DAILY_REGISTRATIONS_SQL = """
SELECT CAST(reg_time AS BIGINT) AS date,
       CAST(count(*) FILTER (WHERE log_level = 'INFO') AS BIGINT) AS "regCnt"
FROM reg_log GROUP BY reg_time
"""

DAILY_REGISTRATIONS_FILLED_SQL = """
WITH d AS (SELECT strptime(reg_time, '%Y%m%d')::DATE AS d, log_level FROM reg_log),
span AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM d)
SELECT CAST(strftime(span.d, '%Y%m%d') AS BIGINT) AS date,
       CAST(count(d.d) FILTER (WHERE d.log_level = 'INFO') AS BIGINT) AS "regCnt"
FROM span LEFT JOIN d ON d.d = span.d GROUP BY span.d
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(d.login_date AS BIGINT) AS date, CAST(coalesce(i.dau, 0) AS BIGINT) AS dau
FROM (SELECT DISTINCT login_date FROM login_log) d
LEFT JOIN (SELECT login_date, count(*) AS dau
           FROM (SELECT DISTINCT * FROM login_log WHERE log_level = 'INFO') GROUP BY login_date) i
USING (login_date)
"""

DAILY_ACTIVE_USERS_BY_NAME_SQL = """
SELECT CAST(login_date AS BIGINT) AS date,
       CAST(count(DISTINCT user_name) FILTER (WHERE log_level = 'INFO') AS BIGINT) AS dau
FROM login_log GROUP BY login_date
"""

_SALES_BODY = """
pairs AS (
  SELECT u.order_date, u.order_id, u.product_id, h.client
  FROM order_units u JOIN order_heads h ON u.order_id = h.order_id AND u.order_date = h.order_date),
ord AS (SELECT order_date, order_id, min(client) AS client FROM pairs GROUP BY 1, 2),
cnt AS (SELECT order_date, count(*) AS total_orders,
               count(*) FILTER (WHERE client = 'pc') AS pc_count,
               count(*) FILTER (WHERE client = 'iOS') AS ios_count FROM ord GROUP BY 1),
mon AS (SELECT p.order_date, sum(CAST(pr.price AS DECIMAL(38,2))) AS m,
               sum(CAST(pr.price AS DECIMAL(38,2))) FILTER (WHERE p.client = 'pc') AS m_pc,
               sum(CAST(pr.price AS DECIMAL(38,2))) FILTER (WHERE p.client = 'iOS') AS m_ios
        FROM pairs p JOIN product_prices pr ON pr.productid = p.product_id
        WHERE pr.price IS NOT NULL GROUP BY 1)
"""

DAILY_SALES_BY_CLIENT_SQL = f"""
WITH days AS (SELECT order_date FROM order_units UNION SELECT order_date FROM order_heads),
{_SALES_BODY}
SELECT CAST(days.order_date AS BIGINT) AS order_date,
       CAST(coalesce(total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(pc_count, 0) AS BIGINT) AS pc_count,
       CAST(coalesce(ios_count, 0) AS BIGINT) AS ios_count,
       CAST(coalesce(total_orders, 0) - coalesce(pc_count, 0) - coalesce(ios_count, 0) AS BIGINT) AS android_count,
       CAST(coalesce(m, 0) AS DOUBLE) AS money_sum,
       CAST(coalesce(m_pc, 0) AS DOUBLE) AS pc_money,
       CAST(coalesce(m_ios, 0) AS DOUBLE) AS ios_money,
       CAST(coalesce(m, 0) - coalesce(m_pc, 0) - coalesce(m_ios, 0) AS DOUBLE) AS android_money
FROM days LEFT JOIN cnt USING (order_date) LEFT JOIN mon USING (order_date)
"""

_RANKED_SQL = """
WITH c AS (SELECT order_date, product_id, count(*) AS sells FROM order_units
           WHERE product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY order_date ORDER BY sells DESC, product_id) AS rank FROM c)
"""

DAILY_TOP_PRODUCTS_SQL = _RANKED_SQL + """
SELECT CAST(d.order_date AS BIGINT) AS date,
       map(['product_id', 'sells'], [coalesce(r1.product_id, ''), coalesce(CAST(r1.sells AS VARCHAR), '0')]) AS first_info,
       map(['product_id', 'sells'], [coalesce(r2.product_id, ''), coalesce(CAST(r2.sells AS VARCHAR), '0')]) AS second_info,
       map(['product_id', 'sells'], [coalesce(r3.product_id, ''), coalesce(CAST(r3.sells AS VARCHAR), '0')]) AS third_info
FROM (SELECT DISTINCT order_date FROM order_units) d
LEFT JOIN r r1 ON r1.order_date = d.order_date AND r1.rank = 1
LEFT JOIN r r2 ON r2.order_date = d.order_date AND r2.rank = 2
LEFT JOIN r r3 ON r3.order_date = d.order_date AND r3.rank = 3
"""

DAILY_PRODUCT_RANKS_SQL = _RANKED_SQL + """
SELECT strptime(order_date, '%Y%m%d')::DATE AS day, CAST(rank AS INTEGER) AS rank, product_id,
       CAST(sells AS BIGINT) AS sells
FROM r WHERE rank <= 3
"""

DAILY_PRODUCT_SALES_SQL = """
SELECT strptime(order_date, '%Y%m%d')::DATE AS day, product_id, CAST(count(*) AS BIGINT) AS sells
FROM order_units WHERE product_id IS NOT NULL GROUP BY order_date, product_id
"""

NIGHTLY_REPORT_RUN_SQL = f"""
WITH units AS (SELECT * FROM order_units WHERE order_date = '20261019'),
heads AS (SELECT * FROM order_heads WHERE order_date = '20261019'),
pairs AS (
  SELECT u.order_date, u.order_id, u.product_id, h.client
  FROM units u JOIN heads h ON u.order_id = h.order_id),
ord AS (SELECT order_id, min(client) AS client FROM pairs GROUP BY 1),
mon AS (SELECT sum(CAST(pr.price AS DECIMAL(38,2))) AS m,
               sum(CAST(pr.price AS DECIMAL(38,2))) FILTER (WHERE p.client = 'pc') AS m_pc,
               sum(CAST(pr.price AS DECIMAL(38,2))) FILTER (WHERE p.client = 'iOS') AS m_ios
        FROM pairs p JOIN product_prices pr ON pr.productid = p.product_id WHERE pr.price IS NOT NULL),
c AS (SELECT product_id, count(*) AS sells FROM units WHERE product_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY sells DESC, product_id) AS rank FROM c),
ic AS (SELECT count(*) AS total, count(*) FILTER (WHERE client = 'pc') AS pc,
              count(*) FILTER (WHERE client = 'iOS') AS ios FROM ord)
SELECT CAST(20261019 AS BIGINT) AS date,
  (SELECT CAST(count(*) AS BIGINT) FROM reg_log WHERE reg_time = '20261019' AND log_level = 'INFO') AS "regCnt",
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM login_log
       WHERE login_date = '20261019' AND log_level = 'INFO')) AS dau,
  CAST(ic.total AS BIGINT) AS total_orders, CAST(ic.pc AS BIGINT) AS pc_count,
  CAST(ic.ios AS BIGINT) AS ios_count, CAST(ic.total - ic.pc - ic.ios AS BIGINT) AS android_count,
  CAST(coalesce(m, 0) AS DOUBLE) AS money_sum, CAST(coalesce(m_pc, 0) AS DOUBLE) AS pc_money,
  CAST(coalesce(m_ios, 0) AS DOUBLE) AS ios_money,
  CAST(coalesce(m, 0) - coalesce(m_pc, 0) - coalesce(m_ios, 0) AS DOUBLE) AS android_money,
  map(['product_id', 'sells'], [coalesce((SELECT product_id FROM r WHERE rank = 1), ''),
      coalesce((SELECT CAST(sells AS VARCHAR) FROM r WHERE rank = 1), '0')]) AS first_info,
  map(['product_id', 'sells'], [coalesce((SELECT product_id FROM r WHERE rank = 2), ''),
      coalesce((SELECT CAST(sells AS VARCHAR) FROM r WHERE rank = 2), '0')]) AS second_info,
  map(['product_id', 'sells'], [coalesce((SELECT product_id FROM r WHERE rank = 3), ''),
      coalesce((SELECT CAST(sells AS VARCHAR) FROM r WHERE rank = 3), '0')]) AS third_info
FROM ic, mon
"""
