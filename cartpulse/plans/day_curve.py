"""The day so far, hour by hour, beside the same hour a week earlier, to notice
a weak day early."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import utc_day, utc_hour
from ..operators.joins import price_lookup, with_price
from ..operators.parsing import filter_successful_logins, filter_successful_registrations
from ..sources.tables import read_table
from .feed_audits import DUCK_FIELDS, order_feed_lines
from .logins import DUCK_TOKENS, login_lines, registration_lines

COUNTS = ("regCnt", "dau", "order_count")


def first_seen(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Per hour: how many values of ``key`` occur for the first time that day.

    An hour whose values all occurred earlier has no row.
    """
    first = rows.groupBy(utc_day("timestamp").alias("day"), key).agg(utc_hour(F.min("timestamp")).alias("hour_start"))
    return first.where(F.col(key).isNotNull()).groupBy("hour_start").agg(F.count(F.lit(1)).alias(name))


def hourly_news(app_feed: DataFrame, order_feed: DataFrame, prices: DataFrame) -> DataFrame:
    """What each hour adds to its day: registrations, new users, new orders and
    money.  Hours without an accepted line have no row."""
    hour, count = utc_hour("timestamp").alias("hour_start"), F.count(F.lit(1))
    registrations = filter_successful_registrations(registration_lines(app_feed))
    logins = filter_successful_logins(login_lines(app_feed))
    lines = order_feed_lines(order_feed)
    money = with_price(lines.groupBy(hour, "product_id").agg(count.alias("units")), price_lookup(prices))
    parts = [registrations.groupBy(hour).agg(count.alias("regCnt")),
             logins.groupBy(hour).agg(F.lit(0).cast("bigint").alias("dau")), first_seen(logins, "user_name", "dau"),
             first_seen(lines, "order_id", "order_count"),
             money.groupBy("hour_start").agg(F.sum(F.col("money") * F.col("units").cast("decimal(20,0)")).alias("money_sum"))]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part, allowMissingColumns=True)
    return found.groupBy("hour_start").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*COUNTS, "money_sum")])


def day_against_last_week(news: DataFrame) -> DataFrame:
    """Running totals since UTC midnight at the end of each hour, and those of
    the hour exactly seven days earlier (null where that day has no row).

    Every day with a row in ``news`` gets all its hours; the latest ends with
    its latest row.  ``news`` has a row per hour at most, so a day is 24 rows.
    """
    news = news.checkpoint()
    latest = news.select(F.max("hour_start")).scalar()
    midnight = F.timestamp_micros(F.unix_date("day") * F.lit(86_400_000_000))
    hours = F.sequence(midnight, midnight + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))
    spine = news.select(utc_day("hour_start").alias("day")).distinct().select("day", F.explode(hours).alias("hour_start"))
    since_midnight = Window.partitionBy("day").orderBy("hour_start")
    totals = [F.coalesce(F.sum(c).over(since_midnight), F.lit(0)).alias(c) for c in (*COUNTS, "money_sum")]
    curve = (spine.where(F.col("hour_start") <= latest).join(news, "hour_start", "left").select("hour_start", "day", *totals)
                  .withColumn("money_sum", F.col("money_sum").cast("double")).drop("day"))
    ago = curve.select((F.col("hour_start") + F.expr("INTERVAL 168 HOURS")).alias("hour_start"),
                       *[F.col(c).alias(f"{c}_week_ago") for c in (*COUNTS, "money_sum")])
    return curve.join(ago, "hour_start", "left")


def shop_day_against_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations, active users, orders and revenue so far, per hour."""
    return day_against_last_week(hourly_news(*[read_table(spark, data_dir, t) for t in ("app_feed", "order_feed", "product_prices")]))


# ------------------------------------------------------------ reference SQL
SHOP_DAY_AGAINST_LAST_WEEK_SQL = f"""
WITH g AS (SELECT topic, timezone('UTC', timestamp) AS ts, {DUCK_TOKENS} AS t
           FROM (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM app_feed)),
p AS (SELECT productid, sum(CAST(price AS DECIMAL(38,2))) AS s FROM product_prices GROUP BY 1),
o AS (SELECT timezone('UTC', timestamp) AS ts, {DUCK_FIELDS} AS f
      FROM (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM order_feed)),
x AS (SELECT ts, 1 AS reg, NULL AS who, NULL AS ord, 0 AS money FROM g WHERE topic = 'user_register' AND len(t) = 17 AND upper(t[9]) <> 'ERROR'
      UNION ALL SELECT ts, 0, t[15], NULL, 0 FROM g
      WHERE topic = 'user_login' AND len(t) = 16 AND upper(t[9]) <> 'ERROR' AND upper(t[11]) = 'LOGIN'
      UNION ALL SELECT ts, 0, NULL, f[1], coalesce(s, 0) FROM o LEFT JOIN p ON productid = f[2] WHERE len(f) >= 3),
h AS (SELECT d + n * INTERVAL 1 HOUR AS h, d FROM (SELECT DISTINCT date_trunc('day', ts)::TIMESTAMP AS d FROM x), range(24) r(n)
      WHERE d + n * INTERVAL 1 HOUR <= (SELECT max(ts) FROM x)),
c AS (SELECT h, sum(reg) AS reg, count(DISTINCT who) AS dau, count(DISTINCT ord) AS orders, sum(money) AS money
      FROM h LEFT JOIN x ON ts >= d AND ts < h + INTERVAL 1 HOUR GROUP BY 1)
SELECT timezone('UTC', c.h) AS hour_start, CAST(coalesce(c.reg, 0) AS BIGINT) AS "regCnt", c.dau AS dau, c.orders AS order_count,
       CAST(coalesce(c.money, 0) AS DOUBLE) AS money_sum,
       CASE WHEN w.h IS NOT NULL THEN CAST(coalesce(w.reg, 0) AS BIGINT) END AS "regCnt_week_ago", w.dau AS dau_week_ago,
       w.orders AS order_count_week_ago, CASE WHEN w.h IS NOT NULL THEN CAST(coalesce(w.money, 0) AS DOUBLE) END AS money_sum_week_ago
FROM c LEFT JOIN c w ON w.h = c.h - INTERVAL 7 DAY
"""
