"""Live jobs: registrations, active users, order totals, best sellers and
host metrics, read from the feeds as streams.

A job hands every record to a function that reduces a micro-batch to rows which
can be added up later (counts, sums, the users or orders of an interval), and
appends them under metric, day and batch.  Readers add them up.  So streams hold
no state: a record counts in its own interval and UTC day however late it
arrives, and only the keys of counted records are looked up, day by day.  Each
``run_*`` starts a job and each ``read_*`` reads its results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import day_key, floor_to, utc_day
from ..operators.joins import MONEY, broadcast_if_small, price_sums, with_price
from ..operators.parsing import (filter_successful_logins, filter_successful_registrations,
                                 parse_host_metrics, parse_login_log, parse_order_lines,
                                 parse_registration_log)
from ..operators.ranking import SLOT_NAMES, top_k, top_k_slots
from ..sources.compaction import merge_closed_days, partition_files, partition_of, read_batches, spread_partitions
from ..sources.feeds import RECORD_KEY, feed_files, stream_feed
from ..sources.store import ReportStore
from ..sources.tables import read_table
from .runner import StreamJob

HOST_METRICS = {"cpu": ("realtime_cpu", ["cpuPercent"]),
                "memory": ("realtime_memory", ["freeMemory", "usedMemory", "memoryPercent"]),
                "disk": ("realtime_diskio", ["tps", "rtps", "wtps"]),
                "network": ("realtime_netio", ["rxpck", "rxkb", "txkb"])}
HOST_GAUGE_NAMES = {"cpuPercent": "cpu_percent", "freeMemory": "free_memory", "usedMemory": "used_memory",
                    "memoryPercent": "memory_percent", "tps": "tps", "rtps": "rtps", "wtps": "wtps",
                    "rxpck": "rxpck", "rxkb": "rxkb", "txkb": "txkb"}
HOST_FAMILY_OUT = {"cpu": "cpu", "memory": "memory", "disk": "diskio", "network": "netio"}


def windows(seconds: int) -> list[F.Column]:
    """Start and end of the record's interval, aligned to the Unix epoch."""
    start = floor_to("timestamp", seconds)
    return [start.alias("window_start"), (start + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end")]


def local_day(ts: str, utc_offset_hours: int = 0) -> F.Column:
    """The calendar day (yyyyMMdd) of a timestamp at a fixed offset from UTC."""
    return day_key(utc_day(F.col(ts) + F.expr(f"INTERVAL {utc_offset_hours} HOURS")))


# ---------------------------------------------------------- registrations
REGISTRATIONS = "window_start timestamp, window_end timestamp, regCnt bigint, day bigint, batch bigint"


def registration_counts(records: DataFrame, every_seconds: int = 10) -> DataFrame:
    """Accepted registration lines per interval."""
    ok = filter_successful_registrations(parse_registration_log(records.where(F.col("topic") == "user_register"), keep=["timestamp", "day"]))
    return ok.groupBy(*windows(every_seconds), "day").agg(F.count(F.lit(1)).alias("regCnt"))


def run_registrations(spark: SparkSession, job: StreamJob, feed: DataFrame, trigger: str | None = None):
    def write(records: DataFrame, batch_id: int, days: list[int]) -> None:
        job.store.write_batch(registration_counts(records), "today_reg", batch_id)
    return job.start_counting(feed.where(F.col("topic") == "user_register"), write, trigger)


def read_registrations(spark: SparkSession, store: ReportStore, days: list[int] | None = None) -> DataFrame:
    parts = store.read(spark, "today_reg", REGISTRATIONS, days)
    return parts.groupBy("window_start", "window_end").agg(F.sum("regCnt").alias("regCnt"))


# ------------------------------------------------------------ active users
LOGINS = "window_end timestamp, user_name string, day bigint, batch bigint"


def login_intervals(records: DataFrame, every_seconds: int = 10, utc_offset_hours: int = 0) -> DataFrame:
    """The users with a successful login in each interval.  Repeated records
    change nothing."""
    logins = filter_successful_logins(parse_login_log(records.where(F.col("topic") == "user_login"), keep=["timestamp"]))
    return logins.select(windows(every_seconds)[1], "user_name", local_day("timestamp", utc_offset_hours).alias("day")).distinct()


def run_active_users(spark: SparkSession, job: StreamJob, feed: DataFrame, trigger: str | None = None,
                     utc_offset_hours: int = 0):
    """Write who logged in, and after every trigger the distinct users so far of
    the days it touched, with the time of the newest login."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        logins = login_intervals(batch, utc_offset_hours=utc_offset_hours).persist()
        try:
            job.store.write_batch(logins, "today_logins", batch_id)
            days = [r.day for r in logins.select("day").distinct().collect()]  # few: the days of one batch
            seen = job.store.read(spark, "today_logins", LOGINS, days)
            users = seen.groupBy("day").agg(F.count_distinct("user_name").alias("dau"), F.max("window_end").alias("time"))
            job.store.write_batch(users, "today_dau", batch_id)
        finally:
            logins.unpersist()
    return job.start(feed.where(F.col("topic") == "user_login"), sink, trigger, "append")


def read_active_users(spark: SparkSession, store: ReportStore) -> DataFrame:
    latest = store.latest(spark, "today_dau", ["day"], schema="dau bigint, time timestamp, day bigint, batch bigint")
    return latest.select(F.col("day").alias("date"), "dau")


# ------------------------------------------------------------ order totals
ORDERS = ("window_start timestamp, window_end timestamp, order_id string, money decimal(38,2), "
          "lines bigint, day bigint, batch bigint")


def order_intervals(records: DataFrame, lookup: DataFrame, every_seconds: int = 30) -> DataFrame:
    """Money and accepted lines of each order in each interval.

    One row per order counts distinct orders exactly without gathering an
    interval's orders into one value.
    """
    lines = parse_order_lines(records.where(F.col("topic") == "order_items"), 3, keep=["timestamp", "day"])
    return with_price(lines, lookup).groupBy(*windows(every_seconds), "order_id", "day").agg(
        F.sum("money").cast(MONEY).alias("money"), F.count(F.lit(1)).alias("lines"))


def price_snapshot(prices: DataFrame) -> DataFrame:
    """The price list's sums per product as they are now, in the shared folder
    (broadcast after their size is checked), so that micro-batches don't read
    the price table again."""
    return broadcast_if_small(price_sums(prices).checkpoint())


def run_order_totals(spark: SparkSession, job: StreamJob, feed: DataFrame, prices: DataFrame, trigger: str | None = None):
    """Prices are those at the start."""
    lookup = price_snapshot(prices)

    def write(records: DataFrame, batch_id: int, days: list[int]) -> None:
        job.store.write_batch(order_intervals(records, lookup), "today_order_count", batch_id)
    return job.start_counting(feed.where(F.col("topic") == "order_items"), write, trigger)


def order_partials(spark: SparkSession, store: ReportStore, days: list[int] | None = None) -> DataFrame:
    parts = store.read(spark, "today_order_count", ORDERS, days)
    return parts.groupBy("window_start", "window_end", "order_id").agg(
        F.sum("money").cast(MONEY).alias("money"), F.sum("lines").alias("lines"))


def read_order_totals(spark: SparkSession, store: ReportStore, days: list[int] | None = None) -> DataFrame:
    parts = order_partials(spark, store, days)
    agg = parts.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("money").alias("money_sum"))
    return agg.select("window_start", "window_end", "order_count",
                      F.col("money_sum").cast("double").alias("money_sum"))


def read_running_revenue(spark: SparkSession, store: ReportStore) -> DataFrame:
    """Revenue and lines since UTC midnight at each window end.  A day holds
    at most 2880 windows, so the running sum is bounded per day."""
    parts = order_partials(spark, store)
    per_window = parts.groupBy("window_start", "window_end").agg(
        F.sum("money").alias("money"), F.sum("lines").alias("lines"))
    run = Window.partitionBy("d").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    per_window = per_window.withColumn("d", utc_day("window_start"))
    return per_window.select("window_end", day_key("d").alias("date"),
                             F.sum("money").over(run).cast("double").alias("revenue"),
                             F.sum("lines").over(run).cast("bigint").alias("lines"))


# ------------------------------------------------------------- best sellers
SALES = "productid string, sells bigint, last timestamp, batch bigint, day bigint, slot int"
LEADERS = "productid string, sells bigint, rank int, time timestamp, day bigint, batch bigint"


def product_counts(records: DataFrame, utc_offset_hours: int = 0) -> DataFrame:
    """Units per product and day, and the time of the newest."""
    lines = parse_order_lines(records.where(F.col("topic") == "order_items"), 2, keep=["timestamp"])
    return lines.groupBy(local_day("timestamp", utc_offset_hours).alias("day"), F.col("product_id").alias("productid")).agg(
        F.count(F.lit(1)).alias("sells"), F.max("timestamp").alias("last"))


def latest_slot(snapshot: DataFrame) -> DataFrame:
    """The newer of the two snapshots of every day."""
    newest = snapshot.groupBy("day").agg(F.max("batch").alias("batch"))
    return snapshot.join(newest, ["day", "batch"], "left_semi")


def add_sales(spark: SparkSession, store: ReportStore, counts: DataFrame, batch_id: int) -> DataFrame:
    """Add a batch's counts to the running units of the days it touches.

    Each day has two snapshots, which take turns: the older one is replaced, so
    that a broken or repeated batch still finds what it has to add to.  Returns
    the new totals.
    """
    days = [r.day for r in counts.select("day").distinct().collect()]  # few: the days of one batch
    before = latest_slot(store.read(spark, "today_product_sells", SALES, days).where(F.col("batch") < batch_id))
    turns = before.select("day", (1 - F.col("slot")).alias("slot")).distinct()
    total = (before.select("day", "productid", "sells", "last").unionByName(counts).groupBy("day", "productid")
                   .agg(F.sum("sells").alias("sells"), F.max("last").alias("last")))
    placed = (total.join(turns, "day", "left").withColumn("slot", F.coalesce("slot", F.lit(0)))
                   .withColumn("batch", F.lit(int(batch_id)).cast("bigint")))
    (placed.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("day", "slot").parquet(store.path("today_product_sells")))
    return latest_slot(store.read(spark, "today_product_sells", SALES, days))


def run_product_counts(spark: SparkSession, job: StreamJob, feed: DataFrame, trigger: str | None = None,
                       n: int = 3, utc_offset_hours: int = 0):
    """Write the running units per product and, after every trigger, the top
    ``n`` of the days it touched, with the time of the newest sale."""
    def write(records: DataFrame, batch_id: int, days: list[int]) -> None:
        counts = product_counts(records, utc_offset_hours).persist()
        try:
            totals = add_sales(spark, job.store, counts, batch_id)
            leaders = top_k(totals, ["day"], [F.desc("sells"), F.col("productid")], n)
            newest = totals.groupBy("day").agg(F.max("last").alias("time"))
            job.store.write_batch(leaders.select("day", "productid", "sells", "rank").join(newest, "day"), "today_topn_product", batch_id)
        finally:
            counts.unpersist()
    return job.start_counting(feed.where(F.col("topic") == "order_items"), write, trigger)


def read_product_sales(spark: SparkSession, store: ReportStore) -> DataFrame:
    latest = latest_slot(store.read(spark, "today_product_sells", SALES))
    return latest.select(F.to_date(F.col("day").cast("string"), "yyyyMMdd").alias("day"), "productid", "sells")


def read_top_products(spark: SparkSession, store: ReportStore, n: int = 3) -> DataFrame:
    ranked = store.read(spark, "today_topn_product", LEADERS)
    last = ranked.groupBy("day").agg(F.max("batch").alias("batch"))
    ranked = ranked.join(last, ["day", "batch"], "left_semi")
    slots = top_k_slots(ranked, ["day"], "productid", "sells", "productid", n)
    return slots.select(F.col("day").alias("date"), *SLOT_NAMES[:n])


# ------------------------------------------------------------ host metrics
def host_sums(records: DataFrame, every_seconds: int = 5) -> DataFrame:
    """Sum of each gauge and number of lines per interval, host and family."""
    parsed = parse_host_metrics(records.where(F.col("topic") == "host_metrics"), keep=["timestamp", "day"])
    return parsed.groupBy(*windows(every_seconds), "hostname", "family", "day").agg(
        *[F.sum(src).alias(out) for out, src in HOST_GAUGE_NAMES.items()], F.count(F.lit(1)).alias("lines"))


def run_host_metrics(spark: SparkSession, job: StreamJob, feed: DataFrame, trigger: str | None = None):
    """Write each family's rows under its metric; a family without rows in a
    batch writes nothing."""
    def write(records: DataFrame, batch_id: int, days: list[int]) -> None:
        sums = host_sums(records).persist()
        try:
            present = {r[0] for r in sums.select("family").distinct().collect()}
            for family, (metric, fields) in HOST_METRICS.items():
                if family in present:
                    rows = sums.where(F.col("family") == family).select(
                        "window_start", "window_end", "hostname", *fields, "lines", "day")
                    job.store.write_batch(rows, metric, batch_id)
        finally:
            sums.unpersist()
    return job.start_counting(feed.where(F.col("topic") == "host_metrics"), write, trigger)


def read_host_metric(spark: SparkSession, store: ReportStore, family: str) -> DataFrame:
    metric, fields = HOST_METRICS[family]
    schema = ("window_start timestamp, window_end timestamp, hostname string, "
              + ", ".join(f"{f} double" for f in fields) + ", lines bigint, day bigint, batch bigint")
    sums = store.read(spark, metric, schema)
    return sums.groupBy("window_start", "window_end", "hostname").agg(*[(F.sum(f) / F.sum("lines")).alias(f) for f in fields])


def read_host_fanout(spark: SparkSession, store: ReportStore) -> DataFrame:
    """The four outputs in long form: (window_start, hostname, family, field, value)."""
    parts = []
    for family, (_, fields) in HOST_METRICS.items():
        df = read_host_metric(spark, store, family)
        stacked = df.select("window_start", "hostname", F.lit(HOST_FAMILY_OUT[family]).alias("family"),
                            F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))
                                                for f in fields])).alias("kv"))
        parts.append(stacked.select("window_start", "hostname", "family", "kv.field", "kv.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ intake
INTAKE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
INTAKE_SCHEMA = ("key string, value string, topic string, partition int, offset bigint, timestamp timestamp, "
                 "day date, batch bigint")
TASK_BYTES = 128 << 20  # records that one task holds while it lands them
ROW_BYTES = 100  # of a record besides its key and value


def intake_stream(feeds: list[DataFrame]) -> DataFrame:
    """All feeds as one stream of delivered records with their UTC day."""
    union = feeds[0].select(*INTAKE_COLUMNS)
    for f in feeds[1:]:
        union = union.unionByName(f.select(*INTAKE_COLUMNS))
    return union.withColumn("day", utc_day("timestamp"))


def run_intake(spark: SparkSession, job: StreamJob, feeds: list[DataFrame], trigger: str | None = None):
    """Land each record once, partitioned by topic and day, however late it is.

    Redeliveries are exact copies.  They are removed within a micro-batch and
    against what earlier ones landed for the days it touches, so the job keeps
    no state.  Each micro-batch writes its own ``batch=`` partitions: a retried
    batch replaces exactly them, and a resumed run leaves the same table.
    """
    path, keys = job.store.path("intake"), ["topic", "day"]
    row_bytes = F.lit(ROW_BYTES) + F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))

    def sink(batch: DataFrame, batch_id: int) -> None:
        sizes = batch.groupBy("day", partition_of(keys).alias("place")).agg(F.sum(row_bytes).alias("bytes")).collect()  # few: topics and days of one batch
        new = batch
        if job.store.has_documents(spark, "intake"):
            landed = spark.read.schema(INTAKE_SCHEMA).parquet(path).where(F.col("day").isin([r.day for r in sizes]) & (F.col("batch") < batch_id))
            new = batch.join(landed.select(*RECORD_KEY), RECORD_KEY, "left_anti").select(*batch.columns)
        # Copies meet in the task that writes them, so records are shuffled once.
        pieces = {r.place: -(-r.bytes // TASK_BYTES) for r in sizes}
        (spread_partitions(new, keys, pieces, F.xxhash64(*RECORD_KEY)).distinct().drop("task")
            .withColumn("batch", F.lit(int(batch_id)).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(*keys, "batch").parquet(path))
    return job.start(intake_stream(feeds), sink, trigger, output_mode="append")


def read_intake(spark: SparkSession, store: ReportStore) -> DataFrame:
    """The landed records; none before the first run."""
    if store.has_documents(spark, "intake"):
        table = read_batches(spark, store.path("intake"), INTAKE_SCHEMA, ["topic", "day"])
    else:
        table = spark.createDataFrame([], INTAKE_SCHEMA)
    return table.select(*INTAKE_COLUMNS, "day")


# ------------------------------------------------------------------- jobs
def feed_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the three feeds as one de-duplicated record table partitioned by
    topic and day, resuming from the last committed offsets."""
    job = StreamJob(spark, "feed_intake", data_dir)
    feeds = [stream_feed(spark, feed_files(data_dir, f)) for f in ("order_feed", "app_feed", "host_feed")]
    run_intake(spark, job, feeds).awaitTermination()
    return read_intake(spark, job.store)


def feed_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feeds, merge the small files of closed days, and list what each
    topic and day of the table then consists of."""
    feed_intake(spark, data_dir)
    table = StreamJob(spark, "feed_intake", data_dir).store.path("intake")
    merge_closed_days(spark, table, INTAKE_SCHEMA, ["topic", "day"])
    return partition_files(spark, table, INTAKE_SCHEMA, ["topic", "day"])


def intake_status(delivered: DataFrame, landed: DataFrame) -> DataFrame:
    """Per topic partition: the last landed offset, how far it and its time are
    behind the newest delivered record, and the delivered records missing."""
    records = delivered.select(*RECORD_KEY, "timestamp").distinct()
    key = ["topic", "partition"]
    there = landed.groupBy(*key).agg(F.max("offset").alias("last_offset"), F.max("timestamp").alias("last_time"))
    missing = (records.join(landed.select(*RECORD_KEY), RECORD_KEY, "left_anti").groupBy(*key).agg(F.count(F.lit(1)).alias("missing")))
    newest = records.groupBy(*key).agg(F.max("offset").alias("newest_offset"))
    newest_time = records.groupBy("topic").agg(F.max("timestamp").alias("newest_time"))
    lag = (F.unix_micros("newest_time") - F.unix_micros("last_time")) / 1e6
    return (newest.join(there, key, "left").join(missing, key, "left").join(newest_time, "topic")
                  .select(*key, "last_offset", "newest_offset", (F.col("newest_offset") - F.col("last_offset")).alias("offset_lag"),
                          F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"), lag.alias("lag_s")))


def live_feed_intake_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the table that the intake has landed is behind the feeds, per
    partition.  Only reads it."""
    landed = read_intake(spark, StreamJob(spark, "feed_intake", data_dir).store)
    feeds = [read_table(spark, data_dir, f) for f in ("order_feed", "app_feed", "host_feed")]
    return intake_status(feeds[0].unionByName(feeds[1]).unionByName(feeds[2]), landed)


def _feed_job(spark: SparkSession, data_dir: str, name: str, feed: str):
    job = StreamJob(spark, name, data_dir)
    return job, stream_feed(spark, feed_files(data_dir, feed))


def live_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per 10-second window from the app feed stream."""
    job, feed = _feed_job(spark, data_dir, "live_registrations", "app_feed")
    run_registrations(spark, job, feed).awaitTermination()
    return read_registrations(spark, job.store)


def live_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running count of distinct successful-login users per UTC day."""
    job, feed = _feed_job(spark, data_dir, "live_active_users", "app_feed")
    run_active_users(spark, job, feed).awaitTermination()
    return read_active_users(spark, job.store)


def _order_job(spark: SparkSession, data_dir: str) -> StreamJob:
    job, feed = _feed_job(spark, data_dir, "live_order_totals", "order_feed")
    run_order_totals(spark, job, feed, read_table(spark, data_dir, "product_prices")).awaitTermination()
    return job


def live_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and revenue per 30-second window from the order stream."""
    return read_order_totals(spark, _order_job(spark, data_dir).store)


def running_revenue_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue since UTC midnight at the end of each 30-second window."""
    return read_running_revenue(spark, _order_job(spark, data_dir).store)


def _product_job(spark: SparkSession, data_dir: str) -> StreamJob:
    job, feed = _feed_job(spark, data_dir, "live_top_products", "order_feed")
    run_product_counts(spark, job, feed).awaitTermination()
    return job


def live_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running units per product and UTC day."""
    return read_product_sales(spark, _product_job(spark, data_dir).store)


def live_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running top three products per UTC day."""
    return read_top_products(spark, _product_job(spark, data_dir).store)


def host_monitor(spark: SparkSession, data_dir: str) -> StreamJob:
    """Process what the host feed holds; the job's store has the results."""
    job, feed = _feed_job(spark, data_dir, "host_monitor", "host_feed")
    run_host_metrics(spark, job, feed).awaitTermination()
    return job


def live_host_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CPU per host and 5-second window."""
    return read_host_metric(spark, host_monitor(spark, data_dir).store, "cpu")


def live_host_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean free, used and percent memory per host and 5-second window."""
    return read_host_metric(spark, host_monitor(spark, data_dir).store, "memory")


def live_host_disk_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean disk transfer rates per host and 5-second window."""
    return read_host_metric(spark, host_monitor(spark, data_dir).store, "disk")


def live_host_network_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean network rates per host and 5-second window, interfaces averaged."""
    return read_host_metric(spark, host_monitor(spark, data_dir).store, "network")


def host_metrics_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole host monitor job in long form."""
    return read_host_fanout(spark, host_monitor(spark, data_dir).store)


# ------------------------------------------------------------ reference SQL
def _duck_parts():
    from ..plans.feed_audits import DUCK_FIELDS
    from ..plans.hosts import DUCK_HOST_LINES
    from ..plans.logins import DUCK_TOKENS
    return DUCK_FIELDS, DUCK_HOST_LINES, DUCK_TOKENS


_FIELDS, _HOST, _TOKENS = _duck_parts()


def _duck_window(seconds: int, end: bool = False) -> str:
    shift = f" + {seconds}" if end else ""
    return f"to_timestamp((floor(epoch_us(timestamp) / {seconds * 1_000_000}) * {seconds}{shift})::DOUBLE)"


FEED_INTAKE_SQL = """
WITH a AS (SELECT * FROM order_feed UNION ALL SELECT * FROM app_feed UNION ALL SELECT * FROM host_feed)
SELECT DISTINCT key, value, topic, partition, "offset", timestamp,
       CAST(timezone('UTC', timestamp) AS DATE) AS day FROM a
"""

LIVE_REGISTRATIONS_SQL = f"""
WITH r AS (SELECT DISTINCT partition, "offset", timestamp, {_TOKENS} AS t FROM app_feed WHERE topic = 'user_register')
SELECT {_duck_window(10)} AS window_start, {_duck_window(10, True)} AS window_end,
       CAST(count(*) AS BIGINT) AS "regCnt"
FROM r WHERE len(t) = 17 AND upper(t[9]) <> 'ERROR' GROUP BY 1, 2
"""

LIVE_ACTIVE_USERS_SQL = f"""
WITH r AS (SELECT timestamp, {_TOKENS} AS t FROM app_feed WHERE topic = 'user_login')
SELECT CAST(strftime(CAST(timezone('UTC', timestamp) AS DATE), '%Y%m%d') AS BIGINT) AS date,
       CAST(count(DISTINCT t[15]) AS BIGINT) AS dau
FROM r WHERE len(t) = 16 AND upper(t[9]) <> 'ERROR' AND upper(t[11]) = 'LOGIN' GROUP BY 1
"""

_ORDER_LINES = f"""
l AS (SELECT DISTINCT topic, partition, "offset", timestamp, {_FIELDS} AS f FROM order_feed),
a AS (SELECT timestamp, f[1] AS order_id, f[2] AS product_id FROM l WHERE len(f) >= 3),
ps AS (SELECT productid, sum(CAST(price AS DECIMAL(38,2))) AS s FROM product_prices GROUP BY 1),
m AS (SELECT a.*, coalesce(ps.s, 0) AS money FROM a LEFT JOIN ps ON ps.productid = a.product_id)
"""

LIVE_ORDER_TOTALS_SQL = "WITH " + _ORDER_LINES + f"""
SELECT {_duck_window(30)} AS window_start, {_duck_window(30, True)} AS window_end,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(sum(money) AS DOUBLE) AS money_sum
FROM m GROUP BY 1, 2
"""

RUNNING_REVENUE_TODAY_SQL = "WITH " + _ORDER_LINES + f""",
w AS (SELECT {_duck_window(30, True)} AS window_end, sum(money) AS money, count(*) AS lines FROM m GROUP BY 1)
SELECT window_end, CAST(strftime(CAST(timezone('UTC', window_end - INTERVAL 30 SECOND) AS DATE), '%Y%m%d') AS BIGINT) AS date,
       CAST(sum(money) OVER (PARTITION BY CAST(timezone('UTC', window_end - INTERVAL 30 SECOND) AS DATE)
                             ORDER BY window_end) AS DOUBLE) AS revenue,
       CAST(sum(lines) OVER (PARTITION BY CAST(timezone('UTC', window_end - INTERVAL 30 SECOND) AS DATE)
                             ORDER BY window_end) AS BIGINT) AS lines
FROM w
"""

_PRODUCT_COUNTS = f"""
l AS (SELECT DISTINCT topic, partition, "offset", timestamp, {_FIELDS} AS f FROM order_feed),
c AS (SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, f[2] AS productid, count(*) AS sells
      FROM l WHERE len(f) >= 2 GROUP BY 1, 2)
"""

LIVE_PRODUCT_SALES_SQL = "WITH " + _PRODUCT_COUNTS + """
SELECT day, productid, CAST(sells AS BIGINT) AS sells FROM c
"""

LIVE_TOP_PRODUCTS_SQL = "WITH " + _PRODUCT_COUNTS + """,
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY sells DESC, productid) AS rank FROM c)
SELECT CAST(strftime(d.day, '%Y%m%d') AS BIGINT) AS date,
       map(['productid', 'sells'], [coalesce(r1.productid, ''), coalesce(CAST(r1.sells AS VARCHAR), '0')]) AS first_info,
       map(['productid', 'sells'], [coalesce(r2.productid, ''), coalesce(CAST(r2.sells AS VARCHAR), '0')]) AS second_info,
       map(['productid', 'sells'], [coalesce(r3.productid, ''), coalesce(CAST(r3.sells AS VARCHAR), '0')]) AS third_info
FROM (SELECT DISTINCT day FROM c) d
LEFT JOIN r r1 ON r1.day = d.day AND r1.rank = 1
LEFT JOIN r r2 ON r2.day = d.day AND r2.rank = 2
LEFT JOIN r r3 ON r3.day = d.day AND r3.rank = 3
"""

_HOST_WINDOWS = "WITH " + _HOST + f""",
hw AS (SELECT *, {_duck_window(5)} AS window_start, {_duck_window(5, True)} AS window_end FROM ok)
"""

LIVE_HOST_CPU_SQL = _HOST_WINDOWS + """
SELECT window_start, window_end, key AS hostname, avg(c) AS "cpuPercent" FROM hw WHERE family = 'cpu' GROUP BY 1, 2, 3
"""

LIVE_HOST_MEMORY_SQL = _HOST_WINDOWS + """
SELECT window_start, window_end, key AS hostname, avg(g1) AS "freeMemory", avg(g2) AS "usedMemory",
       avg(g3) AS "memoryPercent" FROM hw WHERE family = 'memory' GROUP BY 1, 2, 3
"""

LIVE_HOST_DISK_IO_SQL = _HOST_WINDOWS + """
SELECT window_start, window_end, key AS hostname, avg(g1) AS tps, avg(g2) AS rtps, avg(g3) AS wtps
FROM hw WHERE family = 'disk' GROUP BY 1, 2, 3
"""

LIVE_HOST_NETWORK_IO_SQL = _HOST_WINDOWS + """
SELECT window_start, window_end, key AS hostname, avg(g1) AS rxpck, avg(g2) AS rxkb, avg(g3) AS txkb
FROM hw WHERE family = 'network' GROUP BY 1, 2, 3
"""

HOST_METRICS_FANOUT_SQL = _HOST_WINDOWS + """,
m AS (SELECT window_start, key AS hostname, family, avg(c) AS c, avg(g1) AS g1, avg(g2) AS g2, avg(g3) AS g3
      FROM hw GROUP BY 1, 2, 3)
SELECT window_start, hostname, 'cpu' AS family, 'cpuPercent' AS field, c AS value FROM m WHERE family = 'cpu'
UNION ALL SELECT window_start, hostname, 'memory', 'freeMemory', g1 FROM m WHERE family = 'memory'
UNION ALL SELECT window_start, hostname, 'memory', 'usedMemory', g2 FROM m WHERE family = 'memory'
UNION ALL SELECT window_start, hostname, 'memory', 'memoryPercent', g3 FROM m WHERE family = 'memory'
UNION ALL SELECT window_start, hostname, 'diskio', 'tps', g1 FROM m WHERE family = 'disk'
UNION ALL SELECT window_start, hostname, 'diskio', 'rtps', g2 FROM m WHERE family = 'disk'
UNION ALL SELECT window_start, hostname, 'diskio', 'wtps', g3 FROM m WHERE family = 'disk'
UNION ALL SELECT window_start, hostname, 'netio', 'rxpck', g1 FROM m WHERE family = 'network'
UNION ALL SELECT window_start, hostname, 'netio', 'rxkb', g2 FROM m WHERE family = 'network'
UNION ALL SELECT window_start, hostname, 'netio', 'txkb', g3 FROM m WHERE family = 'network'
"""
