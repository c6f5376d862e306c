"""Live sales and active users by client platform.

Which client an order or a user is on comes from a feed of its own, whose
records may arrive before or after the orders and logins.  Both jobs store what
each feed says and put the two together when results are read, so the order of
arrival makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.shop import platform_of
from ..functions.time import day_key, utc_day
from ..operators.parsing import filter_successful_logins, parse_login_log
from ..sources.feeds import feed_files, stream_feed
from ..sources.store import ReportStore
from ..sources.tables import read_table
from . import jobs
from .runner import StreamJob

ORDER_CLIENTS = "order_id string, client string, day bigint, batch bigint"
USER_CLIENTS = "user_name string, client string, since timestamp, day bigint, batch bigint"
LOGIN_TIMES = "user_name string, timestamp timestamp, day bigint, batch bigint"


def client_records(records: DataFrame, topic: str, key: str) -> DataFrame:
    """The orders' or users' clients that a feed names; lines without one are dropped."""
    fields = F.split("value", ",")
    return (records.where(F.col("topic") == topic)
                   .select(fields[0].alias(key), F.get(fields, F.lit(1)).alias("client"), "timestamp", day_key(utc_day("timestamp")).alias("day"))
                   .where(F.col("client") != ""))


# ------------------------------------------------------------------- sales
def run_sales_by_client(spark: SparkSession, job: StreamJob, feed: DataFrame, prices: DataFrame, trigger: str | None = None):
    """``feed`` holds the records of orders and of their clients."""
    lookup = jobs.price_snapshot(prices)

    def write(records: DataFrame, batch_id: int, days: list[int]) -> None:
        job.store.write_batch(jobs.order_intervals(records, lookup), "today_order_count", batch_id)
        clients = client_records(records, "order_client", "order_id").groupBy("day", "order_id").agg(F.min("client").alias("client"))
        job.store.write_batch(clients, "order_clients", batch_id)
    return job.start_counting(feed.where(F.col("topic").isin("order_items", "order_client")), write, trigger)


def read_sales_by_client(spark: SparkSession, store: ReportStore) -> DataFrame:
    """Orders and revenue per interval; an order without a client counts among
    the rest, until its client's record arrives."""
    orders = jobs.order_partials(spark, store)
    clients = store.read(spark, "order_clients", ORDER_CLIENTS).groupBy("order_id").agg(F.min("client").alias("client"))
    placed = orders.join(clients, "order_id", "left").withColumn("platform", platform_of("client"))
    on = {"pc": F.col("platform") == "pc", "ios": F.col("platform") == "iOS", "android": F.col("platform") == "android"}
    money = lambda which: F.coalesce(F.sum(which), F.lit(0)).cast("double")
    return placed.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("total_orders"), *[F.count_if(is_on).alias(f"{p}_count") for p, is_on in on.items()],
        money(F.col("money")).alias("money_sum"), *[money(F.when(is_on, F.col("money"))).alias(f"{p}_money") for p, is_on in on.items()])


def live_sales_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per 30-second interval, split into pc, iOS and the rest."""
    job = StreamJob(spark, "live_sales_by_client", data_dir)
    feed = stream_feed(spark, feed_files(data_dir, "order_feed")).unionByName(stream_feed(spark, feed_files(data_dir, "client_feed")))
    run_sales_by_client(spark, job, feed, read_table(spark, data_dir, "product_prices")).awaitTermination()
    return read_sales_by_client(spark, job.store)


# ------------------------------------------------------------ active users
def run_active_users_by_client(spark: SparkSession, job: StreamJob, feed: DataFrame, trigger: str | None = None):
    """``feed`` holds the records of logins and of users' clients.  Repeated
    records change nothing."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        logins = filter_successful_logins(parse_login_log(batch.where(F.col("topic") == "user_login"), keep=["timestamp"]))
        job.store.write_batch(logins.select("user_name", "timestamp", day_key(utc_day("timestamp")).alias("day")).distinct(), "login_times", batch_id)
        clients = client_records(batch, "user_client", "user_name").withColumnRenamed("timestamp", "since")
        job.store.write_batch(clients.distinct(), "user_clients", batch_id)
    return job.start(feed.where(F.col("topic").isin("user_login", "user_client")), sink, trigger, "append")


def clients_at(logins: DataFrame, clients: DataFrame) -> DataFrame:
    """Add to each login the client that its user's latest earlier record names.

    A user's records become periods, of which one holds the login's time.  A
    user with very many logins is then split over tasks as any skewed join is.
    """
    named = clients.groupBy("user_name", "since").agg(F.min("client").alias("client"))
    until = F.lead("since").over(Window.partitionBy("user_name").orderBy("since"))
    periods = named.select(F.col("user_name").alias("user"), "client", "since", until.alias("until"))
    within = ((F.col("user_name") == F.col("user")) & (F.col("timestamp") >= F.col("since"))
              & (F.col("until").isNull() | (F.col("timestamp") < F.col("until"))))
    return logins.join(periods, within, "left").drop("user", "since", "until")


def read_active_users_by_client(spark: SparkSession, store: ReportStore) -> DataFrame:
    logins = store.read(spark, "login_times", LOGIN_TIMES).select("day", "user_name", "timestamp")
    placed = clients_at(logins, store.read(spark, "user_clients", USER_CLIENTS))
    users = placed.select(F.col("day").alias("date"), platform_of("client").alias("platform"), "user_name").distinct()
    return users.groupBy("date", "platform").agg(F.count(F.lit(1)).alias("dau"))


def live_active_users_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per UTC day and platform, each login on the client its
    user was on at that time."""
    job = StreamJob(spark, "live_active_users_by_client", data_dir)
    feed = stream_feed(spark, feed_files(data_dir, "app_feed")).unionByName(stream_feed(spark, feed_files(data_dir, "client_feed")))
    run_active_users_by_client(spark, job, feed).awaitTermination()
    return read_active_users_by_client(spark, job.store)


# ------------------------------------------------------------ reference SQL
_CLIENTS = """
c AS (SELECT topic, timestamp, f[1] AS who, f[2] AS client FROM (SELECT *, string_split(value, ',') AS f FROM client_feed)
      WHERE len(f) > 1 AND f[2] <> '')
"""

LIVE_SALES_BY_CLIENT_SQL = "WITH " + jobs._ORDER_LINES + "," + _CLIENTS + f""",
o AS (SELECT who AS order_id, min(client) AS client FROM c WHERE topic = 'order_client' GROUP BY 1),
w AS (SELECT m.*, coalesce(client, '') AS client, {jobs._duck_window(30)} AS window_start, {jobs._duck_window(30, True)} AS window_end
      FROM m LEFT JOIN o USING (order_id))
SELECT window_start, window_end, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT order_id) FILTER (client = 'pc') AS BIGINT) AS pc_count,
       CAST(count(DISTINCT order_id) FILTER (client = 'iOS') AS BIGINT) AS ios_count,
       CAST(count(DISTINCT order_id) FILTER (client NOT IN ('pc', 'iOS')) AS BIGINT) AS android_count,
       CAST(sum(money) AS DOUBLE) AS money_sum,
       CAST(coalesce(sum(money) FILTER (client = 'pc'), 0) AS DOUBLE) AS pc_money,
       CAST(coalesce(sum(money) FILTER (client = 'iOS'), 0) AS DOUBLE) AS ios_money,
       CAST(coalesce(sum(money) FILTER (client NOT IN ('pc', 'iOS')), 0) AS DOUBLE) AS android_money
FROM w GROUP BY 1, 2
"""

LIVE_ACTIVE_USERS_BY_CLIENT_SQL = "WITH " + _CLIENTS + f""",
u AS (SELECT who, timestamp, min(client) AS client FROM c WHERE topic = 'user_client' GROUP BY 1, 2),
l AS (SELECT timestamp, t[15] AS who FROM (SELECT timestamp, {jobs._TOKENS} AS t FROM app_feed WHERE topic = 'user_login')
      WHERE len(t) = 16 AND upper(t[9]) <> 'ERROR' AND upper(t[11]) = 'LOGIN')
SELECT CAST(strftime(timezone('UTC', l.timestamp), '%Y%m%d') AS BIGINT) AS date,
       CASE WHEN client IN ('pc', 'iOS') THEN client ELSE 'android' END AS platform, CAST(count(DISTINCT l.who) AS BIGINT) AS dau
FROM l ASOF LEFT JOIN u ON l.who = u.who AND l.timestamp >= u.timestamp GROUP BY 1, 2
"""
