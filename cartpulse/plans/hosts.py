"""Host telemetry reports from the host metric feed.

Lines are parsed once into a family and named gauges (``parse_host_metrics``)
and de-duplicated by record key after projection.  The gateway host sends a
tenth of all lines; every report here aggregates with map-side partial
aggregates or over per-bucket summaries, so its lines never meet in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import blank_tokens, finite_number, token
from ..functions.time import floor_to, hour_of_day, seconds_between, utc_day, utc_hour
from ..operators.parsing import HOST_GAUGES, host_metric_values
from ..operators.ranking import top_k
from ..session import scoped_dir
from ..sources.feeds import distinct_records, spread
from ..sources.tables import read_table

RECORD = ["partition", "offset", "timestamp"]
GAP_SECONDS = 600


def host_lines(host_feed: DataFrame) -> DataFrame:
    """Accepted host metric lines, one per record.  Rejected lines are
    dropped after the de-duplication shuffle, so parsing stays on its
    parallel side."""
    parsed = host_metric_values(host_feed, keep=RECORD)
    return (distinct_records(parsed, ["partition", "offset"])
            .where(F.col("family").isNotNull()).drop("reason"))


def cpu_values(host_feed: DataFrame) -> DataFrame:
    """(timestamp, hostname, cpu) of accepted CPU lines, one per record."""
    t = blank_tokens("value")
    recs = spread(host_feed.select(*RECORD, F.col("key").alias("hostname"), "value")).select(
        *RECORD, "hostname", F.when(F.size(t) == 9, finite_number(token(t, 3))).alias("cpu"))
    return distinct_records(recs.where(F.col("cpu").isNotNull()), ["partition", "offset"])


def daily_health(host_feed: DataFrame) -> DataFrame:
    lines = host_lines(host_feed)
    return lines.groupBy("hostname", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("cpu_percent").alias("cpu_mean"), F.max("cpu_percent").alias("cpu_max"),
        F.avg("memory_percent").alias("mem_percent_mean"), F.max("memory_percent").alias("mem_percent_max"),
        F.avg("tps").alias("tps_mean"), F.avg("rxkb").alias("rxkb_mean"), F.avg("txkb").alias("txkb_mean"))


def value_histogram(values: DataFrame, by: list[str], value: str) -> DataFrame:
    """(by..., value, c, cum, n): per-value counts of each group with the
    cumulative count (the value's rank) and the group size.  Counting is
    combined map-side, so a group holds one row per distinct value."""
    counts = values.groupBy(*by, value).agg(F.count(F.lit(1)).alias("c"))
    grp = Window.partitionBy(*by)
    return counts.select(*by, value, "c",
                         F.sum("c").over(grp.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                         F.sum("c").over(grp).alias("n"))


def cpu_percentiles(host_feed: DataFrame, percents: tuple[int, ...] = (50, 95)) -> DataFrame:
    """Exact hourly median and 95th percentile (nearest rank) per host.

    From the per-value histogram of each host and hour (one row per distinct
    value, however many lines a host sends), the p-th percentile is the
    smallest value whose cumulative count reaches ceil(p/100 * samples), in
    exact integer arithmetic.
    """
    v = cpu_values(host_feed).withColumn("hour_start", utc_hour("timestamp"))
    hist = value_histogram(v, ["hostname", "hour_start"], "cpu")
    ranks = {p: F.floor((F.col("n") * p + 99) / 100) for p in percents}
    return hist.groupBy("hostname", "hour_start").agg(
        F.max("n").alias("samples"),
        *[F.min(F.when(F.col("cum") >= ranks[p], F.col("cpu"))).alias(f"p{p}") for p in percents],
        F.max("cpu").alias("max_cpu"))


def closest_rank(value: str, percent: int) -> F.Column:
    """The value whose rank r is closest to percent/100 of the group size,
    compared exactly as |100 r - percent n| (smaller value on a tie)."""
    gap = F.abs(F.col("cum") * 100 - F.col("n") * percent)
    return F.min_by(F.col(value), F.struct(gap, F.col(value)))


def approx_cpu_quantiles(host_feed: DataFrame, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Daily p50/p95/p99 per host: for each, the value whose rank is closest to
    the percentile, so it lies within 1% of rank wherever a value can.

    A CPU percentage has two decimals, so the per-value histogram of a host
    and day is a bounded summary (at most about ten thousand rows however
    many lines arrive), built with map-side combining and merged like a
    sketch; it answers any quantile exactly.
    """
    v = cpu_values(host_feed).withColumn("day", utc_day("timestamp"))
    hist = value_histogram(v, ["hostname", "day"], "cpu")
    return hist.groupBy("hostname", "day").agg(
        F.max("n").alias("samples"), *[closest_rank("cpu", p).alias(f"p{p}") for p in percents])


def busiest(host_feed: DataFrame, n: int = 5) -> DataFrame:
    """Top hosts by mean CPU per day, with the share of rejected lines."""
    lines = host_metric_values(host_feed.where(F.col("key").isNotNull()), keep=RECORD)
    recs = lines.select(*RECORD, "hostname", F.col("cpu_percent").alias("cpu"),
                        F.col("reason").isNotNull().alias("rejected"))
    recs = distinct_records(recs, ["partition", "offset"])
    agg = recs.groupBy(utc_day("timestamp").alias("day"), "hostname").agg(
        F.avg("cpu").alias("cpu_mean"), F.count("cpu").alias("cpu_lines"),
        (F.count_if("rejected") / F.count(F.lit(1))).alias("rejected_share"))
    ranked = top_k(agg.where(F.col("cpu_lines") > 0), ["day"],
                   [F.col("cpu_mean").desc(), F.col("hostname").asc()], n)
    return ranked.select("day", F.col("rank").cast("int"), "hostname", "cpu_mean", "rejected_share")


def fit_cpu_baseline(cpu: DataFrame, train_end: dt.datetime) -> DataFrame:
    """(hostname, hour, baseline_mean, baseline_std, samples) over records
    before ``train_end``; hosts without a name are left out."""
    train = cpu.where(F.col("hostname").isNotNull() & (F.col("timestamp") < F.lit(train_end)))
    return train.groupBy("hostname", hour_of_day("timestamp").alias("hour")).agg(
        F.avg("cpu").alias("baseline_mean"), F.stddev_pop("cpu").alias("baseline_std"),
        F.count(F.lit(1)).alias("samples"))


def score_cpu_windows(cpu: DataFrame, baseline: DataFrame, score_start: dt.datetime,
                      window_seconds: int = 300, threshold: float = 3.0,
                      min_samples: int = 10) -> DataFrame:
    """5-minute window means that depart from the host's hour-of-day baseline
    by more than ``threshold`` standard deviations."""
    recent = cpu.where(F.col("hostname").isNotNull() & (F.col("timestamp") >= F.lit(score_start)))
    windows = recent.groupBy(floor_to("timestamp", window_seconds).alias("window_start"), "hostname").agg(
        F.avg("cpu").alias("window_mean"))
    windows = windows.withColumn("hour", hour_of_day("window_start"))
    scored = windows.join(baseline, ["hostname", "hour"], "inner").where(
        (F.col("baseline_std") > 0) & (F.col("samples") >= min_samples))
    scored = scored.withColumn("z", (F.col("window_mean") - F.col("baseline_mean")) / F.col("baseline_std"))
    return scored.where(F.abs("z") > threshold).select(
        "window_start", "hostname", "window_mean", "baseline_mean", "baseline_std", "z")


def report_gaps(host_feed: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Silences longer than ``gap_seconds`` between consecutive records of a host.

    Two records in one ``gap_seconds`` bucket are less than a gap apart, so a
    gap can only lie between the last record of a non-empty bucket and the
    first of the host's next non-empty bucket.  Records are first reduced to
    (host, bucket, first, last), which bounds each host's sequence by its time
    span rather than by its line count.
    """
    recs = distinct_records(host_feed.where(F.col("key").isNotNull())
                            .select("topic", "partition", "offset", "timestamp", "key"))
    width = gap_seconds * 1_000_000
    buckets = recs.groupBy(F.col("key").alias("hostname"),
                           F.floor(F.unix_micros("timestamp") / width).alias("b")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    nxt = F.lead("first").over(Window.partitionBy("hostname").orderBy("b"))
    pairs = buckets.select("hostname", F.col("last").alias("gap_start"), nxt.alias("gap_end"))
    gaps = pairs.where(F.col("gap_end").isNotNull()).withColumn(
        "gap_seconds", seconds_between("gap_end", "gap_start"))
    return gaps.where(F.col("gap_seconds") > gap_seconds)


def rejections(host_feed: DataFrame) -> DataFrame:
    """Per host, UTC day and reason: rejected host metric records, and their
    share of the host's records that day (NULL host keys form one host).  The
    day total is a window over at most three reason rows per host and day."""
    lines = host_metric_values(host_feed, keep=RECORD)
    recs = distinct_records(lines.select(*RECORD, "hostname", "reason"), ["partition", "offset"])
    per_reason = recs.groupBy("hostname", utc_day("timestamp").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy("hostname", "day"))
    return (per_reason.withColumn("total", total)
                      .where(F.col("reason").isNotNull())
                      .select("hostname", "day", "reason", F.col("records").alias("rejected"),
                              (F.col("records") / F.col("total")).alias("share")))


# ------------------------------------------------------------------- jobs
def host_daily_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected host metric lines per host, day and reason, to find agents
    that send lines of an unknown shape or with unreadable numbers."""
    return rejections(read_table(spark, data_dir, "host_feed"))


# Training and scoring split of the anomaly job over the landed sample.
ANOMALY_SPLIT = dt.datetime(2026, 10, 26, tzinfo=dt.timezone.utc)


def parse_host_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host metric lines parsed into a family and named gauges."""
    return host_lines(read_table(spark, data_dir, "host_feed")).select(
        *RECORD, "hostname", "family", *HOST_GAUGES)


def host_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily CPU, memory, disk and network summary per host."""
    return daily_health(read_table(spark, data_dir, "host_feed"))


def host_cpu_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact hourly CPU median and 95th percentile per host."""
    return cpu_percentiles(read_table(spark, data_dir, "host_feed"))


def approx_host_cpu_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily CPU percentiles per host."""
    return approx_cpu_quantiles(read_table(spark, data_dir, "host_feed"))


def busiest_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five hosts with the highest mean CPU per day."""
    return busiest(read_table(spark, data_dir, "host_feed"))


def host_cpu_anomalies(spark: SparkSession, data_dir: str, split: dt.datetime = ANOMALY_SPLIT,
                       baseline_dir: str | None = None) -> DataFrame:
    """Fit the hour-of-day CPU baseline, store it as a table, and score later
    5-minute windows against the stored baseline.  Copies of a record have one
    time, so each step reads and de-duplicates its own part of the feed only."""
    feed = read_table(spark, data_dir, "host_feed")
    path = baseline_dir or scoped_dir(spark, "tables", "cpu_baseline", data_dir)
    fit_cpu_baseline(cpu_values(feed.where(F.col("timestamp") < F.lit(split))), split).write.mode("overwrite").parquet(path)
    return score_cpu_windows(cpu_values(feed.where(F.col("timestamp") >= F.lit(split))), spark.read.parquet(path), split)


def host_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of more than ten minutes without a line from a host."""
    return report_gaps(read_table(spark, data_dir, "host_feed"))


# ------------------------------------------------------------ reference SQL
DUCK_HOST_LINES = """
r AS (SELECT DISTINCT topic, partition, "offset", timestamp, key,
             list_filter(string_split(value, ' '), lambda x: x <> '') AS t FROM host_feed),
n AS (SELECT *, len(t) AS n FROM r),
v AS (SELECT *, CASE WHEN n = 9 THEN 'cpu' WHEN n = 12 THEN 'memory' WHEN n = 7 THEN 'disk'
                     WHEN n = 10 THEN 'network' END AS family,
        CASE WHEN n = 9 AND regexp_full_match(t[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(t[4] AS DOUBLE) END AS c,
        CASE WHEN n IN (7, 12) AND regexp_full_match(t[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(t[3] AS DOUBLE)
             WHEN n = 10 AND regexp_full_match(t[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(t[4] AS DOUBLE) END AS g1,
        CASE WHEN n IN (7, 12) AND regexp_full_match(t[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(t[4] AS DOUBLE)
             WHEN n = 10 AND regexp_full_match(t[6], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(t[6] AS DOUBLE) END AS g2,
        CASE WHEN n IN (7, 12) AND regexp_full_match(t[5], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(t[5] AS DOUBLE)
             WHEN n = 10 AND regexp_full_match(t[7], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(t[7] AS DOUBLE) END AS g3
      FROM n),
ok AS (SELECT * FROM v WHERE (family = 'cpu' AND isfinite(c))
          OR (family IN ('memory', 'disk', 'network') AND isfinite(g1) AND isfinite(g2) AND isfinite(g3)))
"""

PARSE_HOST_FEED_SQL = "WITH " + DUCK_HOST_LINES + """
SELECT partition, "offset", timestamp, key AS hostname, family, c AS cpu_percent,
  CASE WHEN family = 'memory' THEN g1 END AS free_memory, CASE WHEN family = 'memory' THEN g2 END AS used_memory,
  CASE WHEN family = 'memory' THEN g3 END AS memory_percent,
  CASE WHEN family = 'disk' THEN g1 END AS tps, CASE WHEN family = 'disk' THEN g2 END AS rtps,
  CASE WHEN family = 'disk' THEN g3 END AS wtps,
  CASE WHEN family = 'network' THEN g1 END AS rxpck, CASE WHEN family = 'network' THEN g2 END AS rxkb,
  CASE WHEN family = 'network' THEN g3 END AS txkb
FROM ok
"""

HOST_DAILY_HEALTH_SQL = "WITH " + DUCK_HOST_LINES + """
SELECT key AS hostname, CAST(timezone('UTC', timestamp) AS DATE) AS day, CAST(count(*) AS BIGINT) AS lines,
       avg(c) AS cpu_mean, max(c) AS cpu_max,
       avg(g3) FILTER (WHERE family = 'memory') AS mem_percent_mean,
       max(g3) FILTER (WHERE family = 'memory') AS mem_percent_max,
       avg(g1) FILTER (WHERE family = 'disk') AS tps_mean,
       avg(g2) FILTER (WHERE family = 'network') AS rxkb_mean,
       avg(g3) FILTER (WHERE family = 'network') AS txkb_mean
FROM ok GROUP BY 1, 2
"""

HOST_CPU_PERCENTILES_SQL = "WITH " + DUCK_HOST_LINES + """
SELECT key AS hostname, date_trunc('hour', timezone('UTC', timestamp)) AS hour_start,
       CAST(count(*) AS BIGINT) AS samples, quantile_disc(c, 0.5) AS p50, quantile_disc(c, 0.95) AS p95,
       max(c) AS max_cpu
FROM ok WHERE family = 'cpu' GROUP BY 1, 2
"""

BUSIEST_HOSTS_SQL = "WITH " + DUCK_HOST_LINES + """,
a AS (SELECT CAST(timezone('UTC', v.timestamp) AS DATE) AS day, v.key AS hostname,
             avg(CASE WHEN v.family = 'cpu' AND isfinite(v.c) THEN v.c END) AS cpu_mean,
             count(CASE WHEN v.family = 'cpu' AND isfinite(v.c) THEN 1 END) AS cpu_lines,
             count(*) FILTER (WHERE NOT coalesce((v.family = 'cpu' AND isfinite(v.c)) OR (v.family IN ('memory', 'disk', 'network')
                  AND isfinite(v.g1) AND isfinite(v.g2) AND isfinite(v.g3)), false)) / count(*) AS rejected_share
      FROM v WHERE v.key IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY cpu_mean DESC, hostname) AS rank
       FROM a WHERE cpu_lines > 0)
SELECT day, CAST(rank AS INTEGER) AS rank, hostname, cpu_mean, rejected_share FROM rk WHERE rank <= 5
"""

HOST_REPORT_GAPS_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", timestamp, key FROM host_feed WHERE key IS NOT NULL),
s AS (SELECT key AS hostname, timestamp AS gap_start,
             lead(timestamp) OVER (PARTITION BY key ORDER BY timestamp) AS gap_end FROM r)
SELECT hostname, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM s WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 600000000
"""

HOST_DAILY_REJECTIONS_SQL = "WITH " + DUCK_HOST_LINES + """,
rs AS (SELECT key AS hostname, CAST(timezone('UTC', timestamp) AS DATE) AS day,
              CASE WHEN family IS NULL THEN 'token_count'
                   WHEN NOT coalesce((family = 'cpu' AND isfinite(c)) OR (family IN ('memory', 'disk', 'network')
                        AND isfinite(g1) AND isfinite(g2) AND isfinite(g3)), false) THEN 'not_number' END AS reason
       FROM v),
t AS (SELECT hostname, day, count(*) AS total FROM rs GROUP BY 1, 2)
SELECT rs.hostname, rs.day, reason, CAST(count(*) AS BIGINT) AS rejected, count(*) / any_value(t.total) AS share
FROM rs JOIN t ON t.hostname IS NOT DISTINCT FROM rs.hostname AND t.day = rs.day
WHERE reason IS NOT NULL GROUP BY 1, 2, 3
"""

HOST_CPU_ANOMALIES_SQL = "WITH " + DUCK_HOST_LINES + """,
cpu AS (SELECT key AS hostname, timestamp, c FROM ok WHERE family = 'cpu' AND key IS NOT NULL),
b AS (SELECT hostname, CAST(hour(timezone('UTC', timestamp)) AS INTEGER) AS hour, avg(c) AS m,
             stddev_pop(c) AS s, count(*) AS n
      FROM cpu WHERE timestamp < TIMESTAMPTZ '2026-10-26 00:00:00+00' GROUP BY 1, 2),
w AS (SELECT hostname, to_timestamp((floor(epoch_us(timestamp) / 300000000) * 300)::DOUBLE) AS window_start,
             avg(c) AS window_mean
      FROM cpu WHERE timestamp >= TIMESTAMPTZ '2026-10-26 00:00:00+00' GROUP BY 1, 2)
SELECT w.window_start, w.hostname, w.window_mean, b.m AS baseline_mean, b.s AS baseline_std,
       (w.window_mean - b.m) / b.s AS z
FROM w JOIN b ON b.hostname = w.hostname AND b.hour = CAST(hour(timezone('UTC', w.window_start)) AS INTEGER)
WHERE b.s > 0 AND b.n >= 10 AND abs((w.window_mean - b.m) / b.s) > 3
"""
