"""Registration and login analytics, from the landed logs and the app feed.

Feed records are parsed column-wise, projected to the few fields a job needs
and only then de-duplicated by record key, so the shuffle carries little.
Per-user sequences (streaks, sessions, rolling windows) partition by user
over distinct (user, day) pairs or use Spark's session windows, whose partial
merge before the shuffle keeps a very active account from flooding one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.shop import is_login, not_error, platform_of
from ..functions.text import blank_tokens, log_tokens, token
from ..functions.time import day_key, floor_to, utc_day, utc_hour
from ..operators.parsing import (LOGIN_TOKENS, REGISTRATION_TOKENS, filter_successful_logins,
                                 log_fields)
from ..operators.ranking import top_k
from ..sources.feeds import distinct_records
from ..sources.tables import day_of_partition, read_table

RECORD = ["partition", "offset", "timestamp"]
SKETCH_RSD = 0.007  # see plans.orders.SKETCH_RSD


# ------------------------------------------------------------ feed parsing
def login_lines(app_feed: DataFrame) -> DataFrame:
    """Parsed 16-token login lines of topic 'user_login', one per record.
    Lines of other lengths are dropped after the de-duplication shuffle, so
    tokenizing stays on its parallel side."""
    parsed = log_fields(app_feed.where(F.col("topic") == "user_login"), keep=RECORD)
    return (distinct_records(parsed, ["partition", "offset"])
            .where(F.col("n_tokens") == LOGIN_TOKENS).drop("n_tokens"))


def registration_lines(app_feed: DataFrame) -> DataFrame:
    """Parsed 17-token registration lines of topic 'user_register'."""
    parsed = log_fields(app_feed.where(F.col("topic") == "user_register"), keep=RECORD)
    return (distinct_records(parsed, ["partition", "offset"])
            .where(F.col("n_tokens") == REGISTRATION_TOKENS)
            .select(*RECORD, "user_name", "log_level"))


def successful_login_records(app_feed: DataFrame) -> DataFrame:
    """Login records that are not errors and whose action is a login."""
    ok = filter_successful_logins(login_lines(app_feed))
    return ok.select("partition", "offset", "timestamp", "user_name",
                     utc_day("timestamp").alias("day"))


def login_users_flagged(app_feed: DataFrame) -> DataFrame:
    """(timestamp, user_name, ok) of every login record, ``ok`` marking
    successful logins; redeliveries are kept, as distinct-user counts need no
    record de-duplication.  Aggregates test ``ok`` inside the aggregate, so
    the tokenizing runs after the input is spread over the cores."""
    parsed = log_fields(app_feed.where(F.col("topic") == "user_login"), keep=["timestamp"])
    ok = (F.col("n_tokens") == LOGIN_TOKENS) & not_error("log_level") & is_login("action")
    return parsed.select("timestamp", "user_name", ok.alias("ok"))




def tokens_of_lines(app_feed: DataFrame) -> DataFrame:
    """Every application log record with its positional tokens."""
    recs = distinct_records(app_feed.select("topic", "partition", "offset", "value"))
    t = log_tokens("value")
    return recs.select("topic", "partition", "offset", t.alias("tokens"),
                       F.size(t).cast("int").alias("n_tokens"))


# ------------------------------------------------------------- login log
def successful_log_logins(login_log: DataFrame) -> DataFrame:
    """Landed login rows with a name, level not 'ERROR' and a login action."""
    return login_log.where(F.col("user_name").isNotNull() & not_error("log_level") & is_login("action"))


def hourly_users(login_log: DataFrame) -> DataFrame:
    ok = successful_log_logins(login_log)
    return (ok.groupBy(utc_hour("login_ts").alias("hour_start"))
              .agg(F.count_distinct("user_name").alias("users"), F.count(F.lit(1)).alias("logins")))


def rolling_active_users(login_log: DataFrame) -> DataFrame:
    """Daily, 7-day and 28-day distinct users on every day of the span.

    Each (user, day) pair covers the days up to its window length, cut where
    the user's next active day takes over, so the covered intervals of one
    user never overlap.  A +1/-1 delta at each interval's ends and a running
    sum over days count distinct users without exploding pairs into days.
    The running sum is over one row per calendar day.
    """
    pairs = successful_log_logins(login_log).select("user_name", utc_day("login_ts").alias("day")).distinct()
    nxt = F.lead("day").over(Window.partitionBy("user_name").orderBy("day"))
    pairs = pairs.withColumn("next_day", nxt)

    def end(length: int):
        last = F.date_add("day", length - 1)
        return F.when(F.col("next_day").isNull(), last).otherwise(
            F.least(last, F.date_sub("next_day", 1)))

    def delta(d, dau: int, w: int, m: int):
        return F.struct(d.alias("d"), F.lit(dau).alias("dau"), F.lit(w).alias("w"), F.lit(m).alias("m"))

    deltas = pairs.select(F.explode(F.array(
        delta(F.col("day"), 1, 1, 1),
        delta(F.date_add("day", 1), -1, 0, 0),
        delta(F.date_add(end(7), 1), 0, -1, 0),
        delta(F.date_add(end(28), 1), 0, 0, -1))).alias("e"))
    per_day = deltas.groupBy(F.col("e.d").alias("day")).agg(
        F.sum("e.dau").alias("ddau"), F.sum("e.w").alias("dw"), F.sum("e.m").alias("dm"))
    span = (pairs.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where(F.col("lo").isNotNull())
                 .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")))
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = span.join(per_day, "day", "left").na.fill(0, ["ddau", "dw", "dm"])
    return filled.select("day",
                         F.sum("ddau").over(run).cast("bigint").alias("dau"),
                         F.sum("dw").over(run).cast("bigint").alias("wau"),
                         F.sum("dm").over(run).cast("bigint").alias("mau"))


def first_registrations(reg_log: DataFrame) -> DataFrame:
    """(user_name, r, cohort_day): each user's earliest accepted registration."""
    ok = reg_log.where(F.col("user_name").isNotNull() & not_error("log_level"))
    return (ok.groupBy("user_name").agg(F.min("reg_ts").alias("r"))
              .withColumn("cohort_day", utc_day("r")))


def retention(reg_log: DataFrame, login_log: DataFrame) -> DataFrame:
    """Day-1 and day-7 login retention per registration cohort day."""
    cohort = first_registrations(reg_log)
    active = (login_log.where(not_error("log_level") & is_login("action"))
                       .select("user_name", utc_day("login_ts").alias("day")).distinct())
    probes = cohort.select("user_name", "cohort_day",
                           F.explode(F.array(F.lit(1), F.lit(7))).alias("k"))
    probes = probes.withColumn("day", F.date_add("cohort_day", F.col("k")))
    hit = probes.join(active.withColumn("hit", F.lit(True)), ["user_name", "day"], "left")
    return hit.groupBy("cohort_day").agg(
        F.count_if(F.col("k") == 1).alias("users"),
        F.count_if((F.col("k") == 1) & F.col("hit").isNotNull()).alias("retained_d1"),
        F.count_if((F.col("k") == 7) & F.col("hit").isNotNull()).alias("retained_d7"))


def first_orders_of_new_users(reg_log: DataFrame, heads: DataFrame) -> DataFrame:
    """Share of each cohort day's new users that order within seven days."""
    cohort = first_registrations(reg_log)
    orders = heads.select("user_name", "order_id", "order_ts")
    within = (cohort.join(orders, "user_name")
                    .where((F.col("order_ts") >= F.col("r")) &
                           (F.col("order_ts") < F.col("r") + F.expr("INTERVAL 7 DAYS"))))
    bought = within.groupBy("cohort_day").agg(F.count_distinct("user_name").alias("buyers_7d"),
                                              F.count_distinct("order_id").alias("orders_7d"))
    sizes = cohort.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("users"))
    out = sizes.join(bought, "cohort_day", "left").na.fill(0, ["buyers_7d", "orders_7d"])
    return out.select("cohort_day", "users", "buyers_7d", "orders_7d",
                      (F.col("buyers_7d") / F.col("users")).alias("buyer_rate"))


def client_mix(login_log: DataFrame) -> DataFrame:
    ok = login_log.where((F.col("log_level") == "INFO") & (F.col("action") == "login") &
                         F.col("user_name").isNotNull())
    return (ok.groupBy(day_of_partition("login_date").alias("day"), platform_of("client").alias("platform"))
              .agg(F.count_distinct("user_name").alias("users"), F.count(F.lit(1)).alias("logins")))


def top_accounts(login_log: DataFrame, n: int = 10) -> DataFrame:
    ok = successful_log_logins(login_log).select(day_of_partition("login_date").alias("day"), "user_name")
    counts = ok.groupBy("day", "user_name").agg(F.count(F.lit(1)).alias("logins"))
    totals = counts.groupBy("day").agg(F.sum("logins").alias("total"))
    ranked = top_k(counts, ["day"], [F.col("logins").desc(), F.col("user_name").asc()], n)
    return (ranked.join(totals, "day")
                  .select("day", F.col("rank").cast("int"), "user_name", "logins",
                          (F.col("logins") / F.col("total")).alias("share")))


def login_streaks(login_log: DataFrame) -> DataFrame:
    """Longest run of consecutive login days per user (gaps and islands)."""
    days = successful_log_logins(login_log).select("user_name", utc_day("login_ts").alias("day")).distinct()
    seq = F.row_number().over(Window.partitionBy("user_name").orderBy("day"))
    islands = days.withColumn("island", F.date_sub("day", seq.cast("int")))
    runs = islands.groupBy("user_name", "island").agg(
        F.count(F.lit(1)).alias("len"), F.min("day").alias("start"), F.max("day").alias("stop"))
    best = F.max(F.struct(F.col("len"), (-F.unix_date("start")).alias("neg_start")))
    agg = runs.groupBy("user_name").agg(F.sum("len").alias("active_days"), best.alias("best"),
                                        F.max("stop").alias("last_day"))
    return agg.select("user_name", F.col("active_days").cast("bigint"),
                      F.col("best.len").cast("int").alias("longest_streak"),
                      F.date_from_unix_date(-F.col("best.neg_start")).alias("streak_start"), "last_day")


# ------------------------------------------------------------ feed reports
def sessions(app_feed: DataFrame, gap_minutes: int = 30, chunk_seconds: int = 3600) -> DataFrame:
    """Sessions of successful logins per user, split by more than
    ``gap_minutes`` of silence.

    A very active account would put all its logins in one task, so sessions
    are first built per (user, hour) in parallel with Spark's session windows;
    a session then continues into the next hour's first session when the gap
    between them is at most ``gap_minutes``.  That merge runs over per-hour
    sessions, a few rows per user and hour.
    """
    ok = successful_login_records(app_feed).withColumn("chunk", floor_to("timestamp", chunk_seconds))
    parts = ok.groupBy("user_name", "chunk", F.session_window("timestamp", f"{gap_minutes} minutes")).agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("user_name").orderBy("start")
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    starts_new = F.coalesce(F.col("start") > F.lag("end").over(order) + gap, F.lit(True))
    numbered = parts.withColumn("new", starts_new.cast("int")).withColumn(
        "sid", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    agg = numbered.groupBy("user_name", "sid").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("n").alias("logins"))
    return agg.select("user_name", "session_start", "session_end", F.col("logins").cast("bigint"))


def failure_rates(app_feed: DataFrame) -> DataFrame:
    """Hourly login attempts, failures and failure rate per service."""
    att = login_lines(app_feed).where(is_login("action"))
    failed = (F.upper("log_level") == "ERROR") | (F.col("status") != "ok")
    agg = (att.groupBy(utc_hour("timestamp").alias("hour_start"),
                       F.regexp_extract("service_token", r"^[^\[]*", 0).alias("service"))
              .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(failed).alias("failures")))
    return agg.withColumn("failure_rate", F.col("failures") / F.col("attempts"))


def error_digest(app_feed: DataFrame) -> DataFrame:
    """Hourly error-level lines per topic and service, with an example."""
    t = blank_tokens("value")
    recs = app_feed.select("topic", "partition", "offset", "timestamp", "value", t.alias("t"))
    errs = recs.where(F.upper(token(F.col("t"), 4)) == "ERROR")
    errs = distinct_records(errs.drop("t").withColumn("service_token", token(t, 3)))
    agg = errs.groupBy(utc_hour("timestamp").alias("hour_start"), "topic",
                       F.regexp_extract("service_token", r"^[^\[]*", 0).alias("service")).agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_if(F.col("value").contains("\n")).alias("with_trace"),
        F.min_by("value", F.struct("partition", "offset")).alias("example"))
    return agg.withColumn("example", F.regexp_extract("example", r"^[^\n]*", 0))


def approx_active_users(app_feed: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    recs = login_users_flagged(app_feed)
    agg = recs.groupBy(utc_day("timestamp").alias("d")).agg(
        F.approx_count_distinct(F.when(F.col("ok"), F.col("user_name")), rsd).cast("double").alias("dau_estimate"),
        F.count_if("ok").alias("accepted"))
    return agg.where(F.col("accepted") > 0).select(day_key("d").alias("date"), "dau_estimate")


def active_users_series(app_feed: DataFrame, every_seconds: int = 10) -> DataFrame:
    """Running distinct users since UTC midnight at the end of each window.

    A user counts from the window of their first accepted login of the day,
    whenever it arrived.  New users per window are summed over the day's
    windows in order; a day has at most 86400 / every_seconds windows.
    """
    recs = login_users_flagged(app_feed)
    width = F.expr(f"INTERVAL {every_seconds} SECONDS")
    recs = recs.select(utc_day("timestamp").alias("d"), "user_name", "ok",
                       (floor_to("timestamp", every_seconds) + width).alias("window_end"))
    windows = recs.groupBy("d", "window_end").agg(F.max("ok").alias("ok")).where("ok").drop("ok")
    first = (recs.groupBy("d", "user_name").agg(F.min(F.when(F.col("ok"), F.col("window_end"))).alias("window_end"))
                 .where(F.col("window_end").isNotNull())
                 .groupBy("d", "window_end").agg(F.count(F.lit(1)).alias("new_users")))
    run = Window.partitionBy("d").orderBy("window_end").rowsBetween(Window.unboundedPreceding, 0)
    series = windows.join(first, ["d", "window_end"], "left").na.fill(0, ["new_users"])
    return series.select("window_end", day_key("d").alias("date"),
                         F.sum("new_users").over(run).cast("bigint").alias("dau"))


def funnel_by_platform(login_log: DataFrame, heads: DataFrame) -> DataFrame:
    """Per UTC day and reporting platform: users with a successful login from
    that platform, buyers with an order from it, buyers who also logged in
    from it that day, and orders."""
    logged = (successful_log_logins(login_log)
              .select(utc_day("login_ts").alias("day"), platform_of("client").alias("platform"), "user_name")
              .distinct().withColumn("logged_in", F.lit(True)))
    bought = (heads.where(F.col("user_name").isNotNull())
                   .select(utc_day("order_ts").alias("day"), platform_of("client").alias("platform"),
                           "user_name", "order_id"))
    buyers = bought.groupBy("day", "platform", "user_name").agg(F.count_distinct("order_id").alias("orders"))
    both = logged.join(buyers, ["day", "platform", "user_name"], "full")
    return both.groupBy("day", "platform").agg(
        F.count_if(F.col("logged_in").isNotNull()).alias("login_users"),
        F.count_if(F.col("orders").isNotNull()).alias("buyers"),
        F.count_if(F.col("logged_in").isNotNull() & F.col("orders").isNotNull()).alias("logged_in_buyers"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"))


# ------------------------------------------------------------------ jobs
def order_funnel_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily login-to-order funnel per reporting platform."""
    return funnel_by_platform(_t(spark, data_dir, "login_log"), _t(spark, data_dir, "order_heads"))


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def parse_login_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login log lines parsed into user, level and action."""
    return login_lines(_t(spark, data_dir, "app_feed")).select(
        "partition", "offset", "timestamp", "user_name", "log_level", "action")


def parse_registration_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration log lines parsed into user and level."""
    return registration_lines(_t(spark, data_dir, "app_feed"))


def log_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional tokens of every application log record."""
    return tokens_of_lines(_t(spark, data_dir, "app_feed"))


def successful_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful login events of the login feed."""
    return successful_login_records(_t(spark, data_dir, "app_feed"))


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login sessions separated by 30 minutes of inactivity."""
    return sessions(_t(spark, data_dir, "app_feed"))


def login_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly share of failed login attempts per service."""
    return failure_rates(_t(spark, data_dir, "app_feed"))


def error_log_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly digest of error-level log lines."""
    return error_digest(_t(spark, data_dir, "app_feed"))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct successful-login users per UTC day."""
    return approx_active_users(_t(spark, data_dir, "app_feed"))


def live_active_users_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily active users at the end of each 10-second window."""
    return active_users_series(_t(spark, data_dir, "app_feed"))


def hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct successful-login users per UTC hour."""
    return hourly_users(_t(spark, data_dir, "login_log"))


def rolling_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and 28-day active users."""
    return rolling_active_users(_t(spark, data_dir, "login_log"))


def registration_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-1 and day-7 retention of each day's new users."""
    return retention(_t(spark, data_dir, "reg_log"), _t(spark, data_dir, "login_log"))


def new_user_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new users who order within seven days."""
    return first_orders_of_new_users(_t(spark, data_dir, "reg_log"), _t(spark, data_dir, "order_heads"))


def client_mix_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily INFO logins and users per client platform."""
    return client_mix(_t(spark, data_dir, "login_log"))


def top_login_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active login accounts per day."""
    return top_accounts(_t(spark, data_dir, "login_log"))


def user_login_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive login days per user."""
    return login_streaks(_t(spark, data_dir, "login_log"))


# ------------------------------------------------------------ reference SQL
def _duck_split(expr: str, delim: str) -> str:
    return (f"CASE WHEN {expr} = '' THEN [''] WHEN rtrim({expr}, '{delim}') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({expr}, '{delim}'), '{delim}') END")


# The three-level split in DuckDB: ',' then ' ' then ':'.
DUCK_TOKENS = ("flatten(list_transform(" + _duck_split("value", ",") +
               ", lambda p: flatten(list_transform(" + _duck_split("p", " ") +
               ", lambda w: " + _duck_split("w", ":") + "))))")

_LOGIN_LINES = f"""
lines AS (SELECT DISTINCT partition, "offset", timestamp, t[15] AS user_name, t[9] AS log_level,
                 t[11] AS action, t[7] AS service_token, t[13] AS status
          FROM (SELECT partition, "offset", timestamp, {DUCK_TOKENS} AS t FROM app_feed
                WHERE topic = 'user_login') WHERE len(t) = 16),
ok AS (SELECT * FROM lines WHERE upper(log_level) <> 'ERROR' AND upper(action) = 'LOGIN')
"""

PARSE_LOGIN_FEED_SQL = "WITH " + _LOGIN_LINES + """
SELECT partition, "offset", timestamp, user_name, log_level, action FROM lines
"""

PARSE_REGISTRATION_FEED_SQL = f"""
SELECT DISTINCT partition, "offset", timestamp, t[15] AS user_name, t[9] AS log_level
FROM (SELECT partition, "offset", timestamp, {DUCK_TOKENS} AS t FROM app_feed WHERE topic = 'user_register')
WHERE len(t) = 17
"""

LOG_LINE_TOKENS_SQL = f"""
SELECT topic, partition, "offset", t AS tokens, CAST(len(t) AS INTEGER) AS n_tokens
FROM (SELECT DISTINCT topic, partition, "offset", {DUCK_TOKENS} AS t FROM app_feed)
"""

SUCCESSFUL_LOGINS_SQL = "WITH " + _LOGIN_LINES + """
SELECT partition, "offset", timestamp, user_name, CAST(timezone('UTC', timestamp) AS DATE) AS day FROM ok
"""

LOGIN_SESSIONS_SQL = "WITH " + _LOGIN_LINES + """,
g AS (SELECT user_name, timestamp,
             CASE WHEN lag(timestamp) OVER (PARTITION BY user_name ORDER BY timestamp) IS NULL
                    OR timestamp - lag(timestamp) OVER (PARTITION BY user_name ORDER BY timestamp) > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS new_session FROM ok),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_name ORDER BY timestamp
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_name, min(timestamp) AS session_start, max(timestamp) AS session_end,
       CAST(count(*) AS BIGINT) AS logins FROM s GROUP BY user_name, sid
"""

LOGIN_FAILURE_RATE_SQL = "WITH " + _LOGIN_LINES + """
SELECT date_trunc('hour', timezone('UTC', timestamp)) AS hour_start,
       regexp_extract(service_token, '^[^\\[]*', 0) AS service,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE upper(log_level) = 'ERROR' OR status <> 'ok') AS BIGINT) AS failures,
       count(*) FILTER (WHERE upper(log_level) = 'ERROR' OR status <> 'ok') / count(*) AS failure_rate
FROM lines WHERE upper(action) = 'LOGIN' GROUP BY 1, 2
"""

ERROR_LOG_DIGEST_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM app_feed),
t AS (SELECT *, list_filter(string_split(value, ' '), lambda x: x <> '') AS t FROM r),
e AS (SELECT * FROM t WHERE upper(t[5]) = 'ERROR')
SELECT date_trunc('hour', timezone('UTC', timestamp)) AS hour_start, topic,
       regexp_extract(t[4], '^[^\\[]*', 0) AS service, CAST(count(*) AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE contains(value, chr(10))) AS BIGINT) AS with_trace,
       regexp_extract(arg_min(value, (partition, "offset")), '^[^\\n]*', 0) AS example
FROM e GROUP BY 1, 2, 3
"""

LIVE_ACTIVE_USERS_SERIES_SQL = "WITH " + _LOGIN_LINES + """,
a AS (SELECT CAST(timezone('UTC', timestamp) AS DATE) AS d, user_name,
             to_timestamp((floor(epoch_us(timestamp) / 10000000) * 10 + 10)::DOUBLE) AS window_end FROM ok),
w AS (SELECT DISTINCT d, window_end FROM a),
f AS (SELECT d, user_name, min(window_end) AS fw FROM a GROUP BY 1, 2)
SELECT w.window_end, CAST(strftime(w.d, '%Y%m%d') AS BIGINT) AS date,
       CAST((SELECT count(*) FROM f WHERE f.d = w.d AND f.fw <= w.window_end) AS BIGINT) AS dau
FROM w
"""

_LOG_OK = """
ok AS (SELECT * FROM login_log WHERE user_name IS NOT NULL AND upper(log_level) <> 'ERROR'
       AND upper(action) = 'LOGIN')
"""

HOURLY_ACTIVE_USERS_SQL = "WITH " + _LOG_OK + """
SELECT date_trunc('hour', timezone('UTC', login_ts)) AS hour_start,
       CAST(count(DISTINCT user_name) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS logins
FROM ok GROUP BY 1
"""

ROLLING_WEEKLY_ACTIVE_USERS_SQL = "WITH " + _LOG_OK + """,
p AS (SELECT DISTINCT user_name, CAST(timezone('UTC', login_ts) AS DATE) AS day FROM ok),
span AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM p)
SELECT s.day,
  CAST((SELECT count(DISTINCT user_name) FROM p WHERE p.day = s.day) AS BIGINT) AS dau,
  CAST((SELECT count(DISTINCT user_name) FROM p WHERE p.day BETWEEN s.day - 6 AND s.day) AS BIGINT) AS wau,
  CAST((SELECT count(DISTINCT user_name) FROM p WHERE p.day BETWEEN s.day - 27 AND s.day) AS BIGINT) AS mau
FROM span s
"""

ORDER_FUNNEL_BY_CLIENT_SQL = "WITH " + _LOG_OK + """,
l AS (SELECT DISTINCT CAST(timezone('UTC', login_ts) AS DATE) AS day,
             CASE WHEN client = 'pc' THEN 'pc' WHEN client = 'iOS' THEN 'iOS' ELSE 'android' END AS platform,
             user_name FROM ok),
b AS (SELECT CAST(timezone('UTC', order_ts) AS DATE) AS day,
             CASE WHEN client = 'pc' THEN 'pc' WHEN client = 'iOS' THEN 'iOS' ELSE 'android' END AS platform,
             user_name, count(DISTINCT order_id) AS orders
      FROM order_heads WHERE user_name IS NOT NULL GROUP BY 1, 2, 3),
j AS (SELECT coalesce(l.day, b.day) AS day, coalesce(l.platform, b.platform) AS platform,
             l.user_name AS lu, b.user_name AS bu, b.orders
      FROM l FULL JOIN b ON l.day = b.day AND l.platform = b.platform AND l.user_name = b.user_name)
SELECT day, platform, CAST(count(lu) AS BIGINT) AS login_users, CAST(count(bu) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE lu IS NOT NULL AND bu IS NOT NULL) AS BIGINT) AS logged_in_buyers,
       CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders
FROM j GROUP BY 1, 2
"""

_COHORT = """
c AS (SELECT user_name, min(reg_ts) AS r FROM reg_log
      WHERE user_name IS NOT NULL AND upper(log_level) <> 'ERROR' GROUP BY 1),
cd AS (SELECT user_name, r, CAST(timezone('UTC', r) AS DATE) AS cohort_day FROM c)
"""

REGISTRATION_RETENTION_SQL = "WITH " + _COHORT + """,
a AS (SELECT DISTINCT user_name, CAST(timezone('UTC', login_ts) AS DATE) AS day FROM login_log
      WHERE upper(log_level) <> 'ERROR' AND upper(action) = 'LOGIN')
SELECT cohort_day, CAST(count(*) AS BIGINT) AS users,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a WHERE a.user_name = cd.user_name
                                      AND a.day = cd.cohort_day + 1)) AS BIGINT) AS retained_d1,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a WHERE a.user_name = cd.user_name
                                      AND a.day = cd.cohort_day + 7)) AS BIGINT) AS retained_d7
FROM cd GROUP BY cohort_day
"""

NEW_USER_FIRST_ORDERS_SQL = "WITH " + _COHORT + """,
m AS (SELECT cd.cohort_day, cd.user_name, h.order_id FROM cd JOIN order_heads h
      ON h.user_name = cd.user_name AND h.order_ts >= cd.r AND h.order_ts < cd.r + INTERVAL 7 DAY),
b AS (SELECT cohort_day, count(DISTINCT user_name) AS buyers_7d, count(DISTINCT order_id) AS orders_7d
      FROM m GROUP BY 1),
s AS (SELECT cohort_day, count(*) AS users FROM cd GROUP BY 1)
SELECT cohort_day, CAST(users AS BIGINT) AS users, CAST(coalesce(buyers_7d, 0) AS BIGINT) AS buyers_7d,
       CAST(coalesce(orders_7d, 0) AS BIGINT) AS orders_7d, coalesce(buyers_7d, 0) / users AS buyer_rate
FROM s LEFT JOIN b USING (cohort_day)
"""

CLIENT_MIX_LOGINS_SQL = """
SELECT strptime(login_date, '%Y%m%d')::DATE AS day,
       CASE WHEN client = 'pc' THEN 'pc' WHEN client = 'iOS' THEN 'iOS' ELSE 'android' END AS platform,
       CAST(count(DISTINCT user_name) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS logins
FROM login_log WHERE log_level = 'INFO' AND action = 'login' AND user_name IS NOT NULL GROUP BY 1, 2
"""

TOP_LOGIN_ACCOUNTS_SQL = "WITH " + _LOG_OK + """,
c AS (SELECT strptime(login_date, '%Y%m%d')::DATE AS day, user_name, count(*) AS logins FROM ok GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY logins DESC, user_name) AS rank,
             sum(logins) OVER (PARTITION BY day) AS total FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, user_name, CAST(logins AS BIGINT) AS logins, logins / total AS share
FROM r WHERE rank <= 10
"""

USER_LOGIN_STREAKS_SQL = "WITH " + _LOG_OK + """,
d AS (SELECT DISTINCT user_name, CAST(timezone('UTC', login_ts) AS DATE) AS day FROM ok),
i AS (SELECT user_name, day, day - CAST(row_number() OVER (PARTITION BY user_name ORDER BY day) AS INTEGER) AS island FROM d),
runs AS (SELECT user_name, count(*) AS len, min(day) AS start FROM i GROUP BY user_name, island),
best AS (SELECT user_name, len, start, row_number() OVER (PARTITION BY user_name ORDER BY len DESC, start) AS rk FROM runs)
SELECT b.user_name, CAST((SELECT count(*) FROM d WHERE d.user_name = b.user_name) AS BIGINT) AS active_days,
       CAST(b.len AS INTEGER) AS longest_streak, b.start AS streak_start,
       (SELECT max(day) FROM d WHERE d.user_name = b.user_name) AS last_day
FROM best b WHERE rk = 1
"""
