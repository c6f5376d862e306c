"""What the users of each registration channel are worth, to decide where to
advertise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.shop import not_error
from ..operators.parsing import filter_successful_logins
from ..sources.tables import read_table
from .profiles import placed_orders


def registered_users(reg: DataFrame) -> DataFrame:
    """(user_name, registered_at, channel) by each user's first registration that
    is not an error; of several channels at that time, the first by name."""
    ok = reg.where(not_error("log_level") & F.col("user_name").isNotNull() & F.col("reg_ts").isNotNull())
    first = F.min(F.struct("reg_ts", F.col("channel").isNull().alias("unknown"), "channel"))
    return ok.groupBy("user_name").agg(first.alias("first")).select("user_name", F.col("first.reg_ts").alias("registered_at"), "first.channel")


def channel_value(reg: DataFrame, login: DataFrame, heads: DataFrame, units: DataFrame, prices: DataFrame) -> DataFrame:
    """Users per channel, and what they did since they registered: log in, order
    and spend.  Logins and orders are reduced to a row per user on the way."""
    users = registered_users(reg)
    last_login = filter_successful_logins(login).groupBy("user_name").agg(F.max("login_ts").alias("last_login"))
    since = placed_orders(heads, units, prices).join(users, "user_name").where(F.col("order_ts") >= F.col("registered_at"))
    orders = since.groupBy("user_name").agg(F.count(F.lit(1)).alias("orders"), F.sum("money").alias("money"))
    both = users.join(last_login, "user_name", "left").join(orders, "user_name", "left")
    return both.groupBy("channel").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("last_login") >= F.col("registered_at")).alias("active_users"),
        F.count("orders").alias("buyers"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("money").cast("double"), F.lit(0.0)).alias("revenue"))


def registration_channel_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, buyers, orders and revenue per registration channel."""
    return channel_value(*[read_table(spark, data_dir, t) for t in ("reg_log", "login_log", "order_heads", "order_units", "product_prices")])


REGISTRATION_CHANNEL_VALUE_SQL = """
WITH u AS (SELECT user_name, reg_ts, channel FROM reg_log WHERE upper(log_level) <> 'ERROR' AND user_name IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY reg_ts, channel NULLS LAST) = 1),
l AS (SELECT DISTINCT user_name FROM u JOIN login_log USING (user_name)
      WHERE upper(login_log.log_level) <> 'ERROR' AND upper(action) = 'LOGIN' AND login_ts >= reg_ts),
h AS (SELECT order_id, user_name, order_ts FROM order_heads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_ts, user_name) = 1),
o AS (SELECT user_name, order_id FROM h JOIN u USING (user_name) WHERE order_ts >= reg_ts),
m AS (SELECT user_name, sum(CAST(price AS DECIMAL(18, 2))) AS money FROM o JOIN order_units USING (order_id) JOIN product_prices ON productid = product_id GROUP BY 1),
n AS (SELECT user_name, count(*) AS orders FROM o GROUP BY 1)
SELECT channel, count(*) AS users, count(l.user_name) AS active_users, count(n.user_name) AS buyers,
       CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders, CAST(coalesce(sum(money), 0) AS DOUBLE) AS revenue
FROM u LEFT JOIN l USING (user_name) LEFT JOIN n USING (user_name) LEFT JOIN m USING (user_name) GROUP BY 1
"""
