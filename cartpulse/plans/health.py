"""Shop activity, application errors and host load side by side, to see whether
an outage or a busy host cost sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blank_tokens
from ..functions.time import floor_to
from ..operators.joins import price_lookup, with_price
from ..operators.parsing import (filter_successful_logins, filter_successful_registrations, parse_host_metrics, parse_login_log,
                                 parse_order_lines, parse_registration_log, token)
from ..sources.feeds import distinct_records
from ..sources.tables import read_table
from .hosts import DUCK_HOST_LINES
from .logins import DUCK_TOKENS

COUNTS = ("registrations", "logins", "orders", "revenue", "errors", "hosts")


def health_timeline(app_feed: DataFrame, order_feed: DataFrame, host_feed: DataFrame, prices: DataFrame, every_seconds: int = 300) -> DataFrame:
    """One row per interval from the first with anything to count to the last,
    quiet ones between included."""
    start, key = floor_to("timestamp", every_seconds).alias("window_start"), ["topic", "partition", "offset", "timestamp"]
    log, count = distinct_records(app_feed), F.count(F.lit(1))
    registrations = filter_successful_registrations(parse_registration_log(log.where(F.col("topic") == "user_register"), keep=["timestamp"]))
    logins = filter_successful_logins(parse_login_log(log.where(F.col("topic") == "user_login"), keep=["timestamp"]))
    errors = log.where(F.upper(token(blank_tokens("value"), 4)) == "ERROR")
    lines = with_price(distinct_records(parse_order_lines(order_feed, 3, keep=key)), price_lookup(prices))
    orders = lines.groupBy(start, "order_id").agg(F.sum("money").alias("money"))
    load = parse_host_metrics(distinct_records(host_feed), keep=["timestamp"]).where(F.col("hostname").isNotNull())
    hosts = load.groupBy(start, "hostname").agg(F.avg("cpu_percent").alias("cpu"))
    parts = [registrations.groupBy(start).agg(count.alias("registrations")), logins.groupBy(start).agg(count.alias("logins")),
             orders.groupBy("window_start").agg(count.alias("orders"), F.sum("money").cast("double").alias("revenue")),
             errors.groupBy(start).agg(count.alias("errors")),
             hosts.groupBy("window_start").agg(count.alias("hosts"), F.max("cpu").alias("busiest_cpu"))]
    # An interval has one row in each part at most, so adding up puts them side by side.
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part, allowMissingColumns=True)
    step = F.expr(f"INTERVAL {every_seconds} SECONDS")
    span = found.agg(F.min("window_start").alias("first"), F.max("window_start").alias("last")).where("first IS NOT NULL")
    quiet = span.select(F.explode(F.sequence("first", "last", step)).alias("window_start"))
    rows = found.unionByName(quiet, allowMissingColumns=True).groupBy("window_start").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS], F.max("busiest_cpu").alias("busiest_cpu"))
    return rows


def shop_health_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity, errors and load per five minutes."""
    return health_timeline(*[read_table(spark, data_dir, t) for t in ("app_feed", "order_feed", "host_feed", "product_prices")])


# ------------------------------------------------------------ reference SQL
_START = "to_timestamp((floor(epoch_us(timestamp) / 300000000) * 300)::DOUBLE)"

SHOP_HEALTH_TIMELINE_SQL = "WITH " + DUCK_HOST_LINES + f""",
g AS (SELECT *, {DUCK_TOKENS} AS tok, list_filter(string_split(value, ' '), lambda x: x <> '') AS words
      FROM (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM app_feed)),
o AS (SELECT timestamp, string_split(rtrim(value, ','), ',') AS f FROM (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM order_feed)),
p AS (SELECT productid, sum(CAST(price AS DECIMAL(38,2))) AS s FROM product_prices GROUP BY 1),
h AS (SELECT {_START} AS w, key, avg(c) AS cpu FROM ok WHERE key IS NOT NULL GROUP BY 1, 2),
x AS (SELECT {_START} AS w, 1 AS reg, 0 AS login, NULL AS order_id, 0 AS money, 0 AS err, NULL AS host, NULL AS cpu FROM g
      WHERE topic = 'user_register' AND len(tok) = 17 AND upper(tok[9]) <> 'ERROR'
      UNION ALL SELECT {_START}, 0, 1, NULL, 0, 0, NULL, NULL FROM g
      WHERE topic = 'user_login' AND len(tok) = 16 AND upper(tok[9]) <> 'ERROR' AND upper(tok[11]) = 'LOGIN'
      UNION ALL SELECT {_START}, 0, 0, NULL, 0, 1, NULL, NULL FROM g WHERE upper(words[5]) = 'ERROR'
      UNION ALL SELECT {_START}, 0, 0, f[1], coalesce(s, 0), 0, NULL, NULL FROM o LEFT JOIN p ON productid = f[2] WHERE len(f) >= 3
      UNION ALL SELECT w, 0, 0, NULL, 0, 0, key, cpu FROM h),
s AS (SELECT unnest(generate_series(min(w), max(w), INTERVAL 5 MINUTE)) AS w FROM x)
SELECT s.w AS window_start, CAST(coalesce(sum(reg), 0) AS BIGINT) AS registrations, CAST(coalesce(sum(login), 0) AS BIGINT) AS logins,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(coalesce(sum(money), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(err), 0) AS BIGINT) AS errors, CAST(count(DISTINCT host) AS BIGINT) AS hosts, max(cpu) AS busiest_cpu
FROM s LEFT JOIN x ON x.w = s.w GROUP BY 1
"""
