"""One profile per user, joined from all landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..operators.joins import MONEY, price_lookup, with_price
from ..sources.tables import read_table


def placed_orders(heads: DataFrame, units: DataFrame, prices: DataFrame) -> DataFrame:
    """(order_id, order_ts, user_name, units, money): each order once, with the
    time and user of its earliest header; units and money are null without lines."""
    owners = heads.groupBy("order_id").agg(F.min(F.struct("order_ts", "user_name")).alias("first"))
    per_product = units.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    lines = (with_price(per_product, price_lookup(prices)).groupBy("order_id")
             .agg(F.sum("n").alias("units"), F.sum(F.col("money") * F.col("n").cast("decimal(20,0)")).cast(MONEY).alias("money")))
    return owners.join(lines, "order_id", "left").select("order_id", "first.*", "units", "money")


def profiles(reg: DataFrame, login: DataFrame, heads: DataFrame, units: DataFrame, prices: DataFrame) -> DataFrame:
    """Registration, logins, orders, units and spending of every user.

    An order belongs to the user of its earliest header.  Each side is reduced
    to a row per user before the sides meet.
    """
    not_error = F.upper("log_level") != "ERROR"
    registered = reg.groupBy("user_name").agg(F.min(F.when(not_error, F.col("reg_ts"))).alias("registered_at"))
    good = not_error & (F.upper("action") == "LOGIN")
    logins = login.groupBy("user_name").agg(F.max(F.when(good, F.col("login_ts"))).alias("last_login"),
                                            F.count_distinct(F.when(good, utc_day("login_ts"))).alias("login_days"))
    orders = (placed_orders(heads, units, prices).groupBy("user_name")
              .agg(F.count(F.lit(1)).alias("orders"), F.max("order_ts").alias("last_order"),
                   F.sum("units").alias("units"), F.sum("money").alias("money")))
    names = heads.select("user_name").distinct()
    both = registered.join(logins, "user_name", "full").join(names.join(orders, "user_name", "left"), "user_name", "full")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return both.where(F.col("user_name").isNotNull()).select(
        "user_name", "registered_at", "last_login", count("login_days"), count("orders"), "last_order", count("units"),
        F.coalesce(F.col("money").cast("double"), F.lit(0.0)).alias("spent"))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per user of the landing tables."""
    return profiles(*[read_table(spark, data_dir, t) for t in ("reg_log", "login_log", "order_heads", "order_units", "product_prices")])


USER_PROFILES_SQL = """
WITH r AS (SELECT user_name, min(reg_ts) FILTER (WHERE upper(log_level) <> 'ERROR') AS registered_at FROM reg_log GROUP BY 1),
l AS (SELECT user_name, max(login_ts) AS last_login, count(DISTINCT CAST(timezone('UTC', login_ts) AS DATE)) AS login_days
      FROM login_log WHERE upper(log_level) <> 'ERROR' AND upper(action) = 'LOGIN' GROUP BY 1),
h AS (SELECT order_id, user_name, order_ts FROM order_heads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_ts, user_name) = 1),
p AS (SELECT productid, sum(CAST(price AS DECIMAL(18, 2))) AS price FROM product_prices GROUP BY 1),
u AS (SELECT order_id, count(*) AS units, sum(price) AS spent FROM order_units LEFT JOIN p ON productid = product_id GROUP BY 1),
o AS (SELECT user_name, count(*) AS orders, max(order_ts) AS last_order, sum(units) AS units, sum(spent) AS spent
      FROM h LEFT JOIN u USING (order_id) GROUP BY 1),
n AS (SELECT user_name FROM reg_log UNION SELECT user_name FROM login_log UNION SELECT user_name FROM order_heads)
SELECT user_name, registered_at, last_login, coalesce(login_days, 0) AS login_days, coalesce(orders, 0) AS orders, last_order,
       CAST(coalesce(units, 0) AS BIGINT) AS units, CAST(coalesce(spent, 0) AS DOUBLE) AS spent
FROM n LEFT JOIN r USING (user_name) LEFT JOIN l USING (user_name) LEFT JOIN o USING (user_name) WHERE user_name IS NOT NULL
"""
