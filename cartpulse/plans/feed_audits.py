"""Feed intake, quarantine and delivery audits, and order-feed batch reports.

All three feeds share the record schema; a record is named by (topic,
partition, offset) and redeliveries are exact copies.  Per-partition sequence
logic (lateness against earlier offsets) is computed in two levels over
fixed-size offset blocks, so no topic partition is processed by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import comma_fields, log_tokens
from ..functions.time import floor_to, seconds_between, utc_day
from ..operators.parsing import host_line, parse_order_lines
from ..sources.feeds import distinct_records, spread
from ..session import scoped_dir
from ..sources.store import path_exists
from ..sources.tables import read_table
from .logins import DUCK_TOKENS

FEEDS = ("order_feed", "app_feed", "host_feed")
OFFSET_BLOCK = 1 << 16


def all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [read_table(spark, data_dir, f) for f in FEEDS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def intake(records: DataFrame) -> DataFrame:
    """One row per record with its UTC day, values kept byte for byte."""
    return distinct_records(records).withColumn("day", utc_day("timestamp"))


def write_intake(records: DataFrame, table_dir: str) -> None:
    """Write the intake table partitioned by topic and day; a rerun over the
    same input replaces the same partitions with the same rows."""
    (intake(records).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "day").parquet(table_dir))


def reject_reason() -> F.Column:
    """Why a record cannot be read by its topic's job, NULL when it can."""
    topic = F.col("topic")
    short = F.size(comma_fields("value")) < 3
    n_log = F.size(log_tokens("value"))
    return (F.when(topic == "order_items", F.when(short, F.lit("short")))
             .when(topic == "user_login", F.when(n_log != 16, F.lit("token_count")))
             .when(topic == "user_register", F.when(n_log != 17, F.lit("token_count")))
             .when(topic == "host_metrics", host_line("value")["reason"]))


def quarantine(records: DataFrame) -> DataFrame:
    """Rejected records with the reason, one row per record."""
    base = spread(records.select("topic", "partition", "offset", "timestamp", "value"))
    rej = base.select("topic", "partition", "offset", "timestamp", reject_reason().alias("reason"), "value")
    return distinct_records(rej.where(F.col("reason").isNotNull()))


def write_quarantine(records: DataFrame, table_dir: str) -> None:
    """Write rejected records partitioned by topic and day; reruns replace."""
    (quarantine(records).withColumn("day", utc_day("timestamp"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "day").parquet(table_dir))


def redelivery(records: DataFrame) -> DataFrame:
    """Delivered rows, distinct records, repeats and offset gaps per partition."""
    agg = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("offset").alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    return agg.select("topic", "partition", "rows", "records",
                      (F.col("rows") - F.col("records")).alias("repeated"), "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"))


def lateness(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Each record's lateness: the latest timestamp among earlier offsets of
    its partition minus its own, floored at 0.

    The running maximum is split in two levels: the maximum of all earlier
    offset blocks (one row per block) and a running maximum inside the
    record's own block (at most ``block`` rows per window partition).
    """
    recs = distinct_records(records.select("topic", "partition", "offset", "timestamp"))
    recs = recs.withColumn("block", F.floor(F.col("offset") / block))
    blocks = recs.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("bmax"))
    prior_blocks = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select("topic", "partition", "block", F.max("bmax").over(prior_blocks).alias("before"))
    inside = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    recs = recs.withColumn("within", F.max("timestamp").over(inside))
    joined = recs.join(blocks, ["topic", "partition", "block"])
    prev = F.greatest("within", "before")
    late = F.when(prev.isNull(), F.lit(0.0)).otherwise(
        F.greatest(seconds_between(prev, "timestamp"), F.lit(0.0)))
    return joined.select("topic", "partition", "offset", "timestamp", late.alias("lateness_s"))


def lateness_profile(records: DataFrame) -> DataFrame:
    late = lateness(records)
    return late.groupBy("topic", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lateness_s") > 60).alias("late_1m"),
        F.count_if(F.col("lateness_s") > 3600).alias("late_1h"),
        F.count_if(F.col("lateness_s") > 86400).alias("late_1d"),
        F.max("lateness_s").alias("max_lateness_s"))


def partition_occupancy(records: DataFrame, topic: str, every_seconds: int = 10) -> DataFrame:
    """Records per partition and window, including partitions that were
    silent in a window.  The topic's partition list is a scalar subquery
    (bounded by the topic's partition count) exploded next to each window."""
    recs = distinct_records(records.where(F.col("topic") == topic)
                            .select("topic", "partition", "offset", "timestamp"))
    counts = recs.groupBy(floor_to("timestamp", every_seconds).alias("window_start"), "partition").agg(
        F.count(F.lit(1)).alias("records"))
    parts = recs.select(F.array_sort(F.collect_set("partition"))).scalar()
    grid = counts.select("window_start").distinct().select("window_start", F.explode(parts).alias("partition"))
    return (grid.join(counts, ["window_start", "partition"], "left")
                .select("window_start", "partition",
                        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                        F.coalesce(F.col("records") == 0, F.col("records").isNull()).alias("is_empty")))


def order_feed_lines(order_feed: DataFrame, min_fields: int = 3) -> DataFrame:
    """Parsed order feed lines with enough fields, one per record."""
    parsed = parse_order_lines(order_feed, min_fields, keep=["topic", "partition", "offset", "timestamp"])
    return distinct_records(parsed)


def peak_minutes(order_feed: DataFrame) -> DataFrame:
    """Busiest minute per day by orders first seen in it.  Redeliveries do not
    change an order's earliest time, so no record de-duplication is needed."""
    lines = parse_order_lines(order_feed, 3, keep=["timestamp"])
    first = lines.groupBy("order_id").agg(floor_to(F.min("timestamp"), 60).alias("minute"))
    per_minute = first.groupBy("minute").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_minute.groupBy(utc_day("minute").alias("day")).agg(
        F.max(F.struct(F.col("n"), (-F.unix_micros("minute")).alias("neg"))).alias("best"),
        F.sum("n").alias("orders_in_day"))
    return per_day.select("day", F.timestamp_micros(-F.col("best.neg")).alias("peak_minute"),
                          F.col("best.n").alias("orders_in_minute"), "orders_in_day")


def heavy_hitters(order_feed: DataFrame, share: float = 0.0075) -> DataFrame:
    """Products sold in at least ``share`` of a UTC day's accepted order
    records, with their counts.

    Counts are exact: the per-(day, product) aggregate is combined map-side
    before the shuffle, so its size is bounded by the products sold, and an
    exact count meets any error bound a sketch would be held to.  With the
    cut between 0.5% and 1% every product above 1% is kept and none below
    0.5% is.
    """
    recs = distinct_records(parse_order_lines(order_feed, 2, keep=["topic", "partition", "offset", "timestamp"]))
    recs = recs.select(utc_day("timestamp").alias("day"), F.col("product_id").alias("productid"))
    counts = recs.groupBy("day", "productid").agg(F.count(F.lit(1)).alias("sells_estimate"))
    totals = counts.groupBy("day").agg(F.sum("sells_estimate").alias("n"))
    return (counts.join(totals, "day")
                  .where(F.col("sells_estimate") >= F.col("n") * F.lit(share))
                  .select("day", "productid", "sells_estimate"))


# ------------------------------------------------------------------- jobs
def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter products per UTC day in the order feed."""
    return heavy_hitters(read_table(spark, data_dir, "order_feed"))


def feed_intake_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three feeds as one de-duplicated record table with a day column,
    read in one batch (for reloading history; the live intake is a stream)."""
    return intake(all_records(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write feed records their jobs cannot read, with the reason, to the
    quarantine table (partitioned by topic and day) and return it."""
    root = table_dir or scoped_dir(spark, "tables", "feed_quarantine", data_dir)
    write_quarantine(all_records(spark, data_dir), root)
    schema = ("topic string, partition int, offset bigint, timestamp timestamp, reason string, value string, day date")
    if not path_exists(spark, root):  # no record was ever rejected
        return spark.createDataFrame([], schema).drop("day")
    return spark.read.schema(schema).parquet(root).drop("day")


def feed_redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, records, redeliveries and offset gaps per topic partition."""
    return redelivery(all_records(spark, data_dir))


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late records arrive per topic and day."""
    return lateness_profile(all_records(spark, data_dir))


def feed_partition_occupancy(spark: SparkSession, data_dir: str, topic: str = "host_metrics") -> DataFrame:
    """Which partitions of the host metrics topic delivered records in each
    10-second window, silent partitions included."""
    return partition_occupancy(read_table(spark, data_dir, "host_feed"), topic)


def parse_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order feed messages parsed into order, product and basket position."""
    return order_feed_lines(read_table(spark, data_dir, "order_feed")).drop("topic")


def peak_order_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest minute of each day in the order feed."""
    return peak_minutes(read_table(spark, data_dir, "order_feed"))


# ------------------------------------------------------------ reference SQL
_ALL = """
a AS (SELECT * FROM order_feed UNION ALL SELECT * FROM app_feed UNION ALL SELECT * FROM host_feed)
"""

FEED_INTAKE_BACKFILL_SQL = "WITH " + _ALL + """
SELECT DISTINCT key, value, topic, partition, "offset", timestamp,
       CAST(timezone('UTC', timestamp) AS DATE) AS day FROM a
"""

FEED_REDELIVERY_AUDIT_SQL = "WITH " + _ALL + """
SELECT topic, partition, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT "offset") AS BIGINT) AS records,
       CAST(count(*) - count(DISTINCT "offset") AS BIGINT) AS repeated, min("offset") AS min_offset,
       max("offset") AS max_offset, CAST(max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS BIGINT) AS missing
FROM a GROUP BY 1, 2
"""

FEED_LATENESS_PROFILE_SQL = "WITH " + _ALL + """,
d AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM a),
p AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM d),
l AS (SELECT *, CASE WHEN prev IS NULL THEN 0.0
                     ELSE greatest((epoch_us(prev) - epoch_us(timestamp)) / 1e6, 0.0) END AS late FROM p)
SELECT topic, CAST(timezone('UTC', timestamp) AS DATE) AS day, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE late > 60) AS BIGINT) AS late_1m,
       CAST(count(*) FILTER (WHERE late > 3600) AS BIGINT) AS late_1h,
       CAST(count(*) FILTER (WHERE late > 86400) AS BIGINT) AS late_1d,
       max(late) AS max_lateness_s
FROM l GROUP BY 1, 2
"""

FEED_PARTITION_OCCUPANCY_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM host_feed WHERE topic = 'host_metrics'),
w AS (SELECT to_timestamp((floor(epoch_us(timestamp) / 10000000) * 10)::DOUBLE) AS window_start, partition FROM d),
c AS (SELECT window_start, partition, count(*) AS n FROM w GROUP BY 1, 2),
g AS (SELECT ws.window_start, ps.partition FROM (SELECT DISTINCT window_start FROM w) ws,
             (SELECT DISTINCT partition FROM d) ps)
SELECT g.window_start, g.partition, CAST(coalesce(c.n, 0) AS BIGINT) AS records, coalesce(c.n, 0) = 0 AS is_empty
FROM g LEFT JOIN c USING (window_start, partition)
"""

DUCK_FIELDS = ("CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] "
                "ELSE string_split(rtrim(value, ','), ',') END")

FEED_QUARANTINE_SQL = "WITH " + _ALL + f""",
d AS (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM a),
f AS (SELECT *, len({DUCK_FIELDS}) AS nf, len({DUCK_TOKENS}) AS nt,
             list_filter(string_split(value, ' '), lambda x: x <> '') AS t FROM d)
SELECT topic, partition, "offset", timestamp, reason, value FROM (
  SELECT *, CASE
    WHEN topic = 'order_items' THEN CASE WHEN nf < 3 THEN 'short' END
    WHEN topic = 'user_login' THEN CASE WHEN nt <> 16 THEN 'token_count' END
    WHEN topic = 'user_register' THEN CASE WHEN nt <> 17 THEN 'token_count' END
    WHEN topic = 'host_metrics' THEN CASE
      WHEN len(t) NOT IN (7, 9, 10, 12) THEN 'token_count'
      WHEN len(t) = 9 AND NOT coalesce(isfinite(TRY_CAST(CASE WHEN regexp_full_match(t[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t[4] END AS DOUBLE)), false) THEN 'not_number'
      WHEN len(t) IN (7, 12) AND NOT (list_bool_and(list_transform([t[3], t[4], t[5]], lambda x: coalesce(regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x AS DOUBLE)), false)))) THEN 'not_number'
      WHEN len(t) = 10 AND NOT (list_bool_and(list_transform([t[4], t[6], t[7]], lambda x: coalesce(regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x AS DOUBLE)), false)))) THEN 'not_number'
    END END AS reason FROM f
  ) x WHERE reason IS NOT NULL
"""

PARSE_ORDER_FEED_SQL = f"""
SELECT DISTINCT partition, "offset", timestamp, f[1] AS order_id, f[2] AS product_id, f[3] AS add_to_cart_order
FROM (SELECT partition, "offset", timestamp, {DUCK_FIELDS} AS f FROM order_feed) WHERE len(f) >= 3
"""

PEAK_ORDER_MINUTE_SQL = f"""
WITH l AS (SELECT timestamp, f[1] AS order_id FROM (SELECT timestamp, {DUCK_FIELDS} AS f FROM order_feed)
           WHERE len(f) >= 3),
o AS (SELECT order_id, date_trunc('minute', timezone('UTC', min(timestamp))) AS minute FROM l GROUP BY 1),
m AS (SELECT minute, count(*) AS n FROM o GROUP BY 1),
r AS (SELECT CAST(minute AS DATE) AS day, minute, n,
             row_number() OVER (PARTITION BY CAST(minute AS DATE) ORDER BY n DESC, minute) AS rk,
             sum(n) OVER (PARTITION BY CAST(minute AS DATE)) AS total FROM m)
SELECT day, minute AS peak_minute, CAST(n AS BIGINT) AS orders_in_minute, CAST(total AS BIGINT) AS orders_in_day
FROM r WHERE rk = 1
"""
