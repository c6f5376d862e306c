"""Order analytics over the landed order tables and the price list.

Orders are reduced to one row per (day, order) before they meet other
tables, and the price list is summed per product and broadcast only after a
row-count check (see ``operators.joins``), so the hot product never lands in
one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.shop import platform_of
from ..functions.time import utc_day
from ..operators.joins import MONEY, broadcast_if_small, lines_with_client, price_lookup, with_price
from ..operators.ranking import top_k
from ..session import scoped_dir
from ..sources.store import path_exists
from ..sources.tables import day_of_partition, read_table

# Relative standard deviation asked of the distinct-count sketch (2^15
# registers, 0.57% standard error): the 2% bound is about 3.5 standard errors
# at any size, and small daily counts are counted almost exactly.
SKETCH_RSD = 0.007


def order_clients(heads: DataFrame) -> DataFrame:
    """(order_date, order_id, client, platform): one client per landed order,
    the smallest non-NULL one among its header rows of that day."""
    return (heads.groupBy("order_date", "order_id")
                 .agg(F.min("client").alias("client"))
                 .withColumn("platform", platform_of("client")))


def order_money(units: DataFrame, prices: DataFrame) -> DataFrame:
    """(order_date, order_id, revenue): summed prices over an order's lines of
    a day; repeated lines add again, unknown products add 0."""
    per_product = units.groupBy("order_date", "order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    return (with_price(per_product, price_lookup(prices))
            .groupBy("order_date", "order_id")
            .agg(F.sum(F.col("money") * F.col("n").cast("decimal(20,0)")).cast(MONEY).alias("revenue")))


def priced_lines(units: DataFrame, heads: DataFrame, prices: DataFrame) -> DataFrame:
    """Every line paired with every header row of its order and day, then with
    every matching price row (NULL price when none matches)."""
    pairs = lines_with_client(units, heads)
    p = prices.select(F.col("productid"), F.col("price"))
    p = broadcast_if_small(p, rows=prices.count())
    joined = pairs.join(p, pairs["product_id"] == p["productid"], "left")
    return joined.select(day_of_partition("order_date").alias("day"), "order_id", "product_id",
                         "add_to_cart_order", "client", platform_of("client").alias("platform"),
                         "price")


def value_by_platform(units: DataFrame, heads: DataFrame, prices: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per day and platform."""
    orders = order_money(units, prices).join(order_clients(heads), ["order_date", "order_id"], "inner")
    agg = orders.groupBy("order_date", "platform").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    return agg.select(day_of_partition("order_date").alias("day"), "platform", "orders",
                      F.col("revenue").cast("double").alias("revenue"),
                      (F.col("revenue").cast("double") / F.col("orders")).alias("aov"))


def product_revenue_top(units: DataFrame, prices: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the highest revenue per day."""
    counts = (units.where(F.col("product_id").isNotNull())
                   .groupBy("order_date", "product_id").agg(F.count(F.lit(1)).alias("units")))
    priced = with_price(counts, price_lookup(prices)).withColumn(
        "revenue", (F.col("money") * F.col("units").cast("decimal(20,0)")).cast(MONEY))
    ranked = top_k(priced, ["order_date"], [F.col("revenue").desc(), F.col("product_id").asc()], n)
    return ranked.select(day_of_partition("order_date").alias("day"), F.col("rank").cast("int"),
                         "product_id", "units", F.col("revenue").cast("double").alias("revenue"))


def basket_sizes(units: DataFrame) -> DataFrame:
    """Orders per day and basket size (distinct basket positions)."""
    sizes = (units.groupBy("order_date", "order_id")
                  .agg(F.count_distinct("add_to_cart_order").cast("int").alias("basket_size")))
    return (sizes.groupBy("order_date", "basket_size").agg(F.count(F.lit(1)).alias("orders"))
                 .select(day_of_partition("order_date").alias("day"), "basket_size", "orders"))


def reorder_rates(units: DataFrame) -> DataFrame:
    """Units, reordered units, their rate and distinct orders per product."""
    agg = (units.where(F.col("product_id").isNotNull()).groupBy("product_id")
                .agg(F.count(F.lit(1)).alias("units"),
                     F.count_if(F.col("reordered") == 1).alias("reordered_units"),
                     F.count_distinct("order_id").alias("orders")))
    return agg.select("product_id", "units", "reordered_units",
                      (F.col("reordered_units") / F.col("units")).alias("reorder_rate"), "orders")


def week_over_week(units: DataFrame) -> DataFrame:
    """Units per product in the last seven landed days versus the seven before.

    The last landed day is a scalar subquery, evaluated once and inlined into
    the filter, so the scan reads only the two weeks.
    """
    day = day_of_partition("order_date")
    last = units.select(F.max(day)).scalar()
    recent = units.where(F.col("product_id").isNotNull() & (day >= F.date_sub(last, 13)) & (day <= last))
    agg = recent.groupBy("product_id").agg(
        F.count_if(day >= F.date_sub(last, 6)).alias("this_week"),
        F.count_if(day <= F.date_sub(last, 7)).alias("last_week"))
    return agg.select("product_id", "this_week", "last_week",
                      F.when(F.col("last_week") > 0,
                             (F.col("this_week") - F.col("last_week")) / F.col("last_week"))
                       .alias("growth"))


def first_rows_per_order(heads: DataFrame) -> DataFrame:
    """(order_id, order_ts, user_name): each order's earliest header row, the
    smallest user name on a tie."""
    first = heads.groupBy("order_id").agg(F.min(F.struct("order_ts", "user_name")).alias("f"))
    return first.select("order_id", F.col("f.order_ts").alias("order_ts"),
                        F.col("f.user_name").alias("user_name"))


def buyer_frequency(heads: DataFrame) -> DataFrame:
    """Per buyer: orders, order days, first and last order, mean gap in days."""
    orders = first_rows_per_order(heads)
    agg = orders.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct(utc_day("order_ts")).alias("order_days"),
        F.min("order_ts").alias("first_order"), F.max("order_ts").alias("last_order"))
    span_days = (F.unix_micros("last_order") - F.unix_micros("first_order")) / F.lit(86_400e6)
    return agg.select("user_name", "orders", "order_days", "first_order", "last_order",
                      F.when(F.col("orders") > 1, span_days / (F.col("orders") - 1)).alias("mean_gap_days"))


def new_and_returning(heads: DataFrame) -> DataFrame:
    """Per UTC day of order_ts: buyers, first-time buyers, returning buyers and
    orders.  A buyer's first order time spans the whole table."""
    h = heads.select("user_name", "order_id", utc_day("order_ts").alias("day"), "order_ts")
    first = h.groupBy("user_name").agg(utc_day(F.min("order_ts")).alias("first_day"))
    buyers = (h.select("day", "user_name").distinct()
               .join(first, "user_name")
               .groupBy("day").agg(F.count(F.lit(1)).alias("buyers"),
                                   F.count_if(F.col("day") == F.col("first_day")).alias("new_buyers")))
    orders = h.groupBy("day").agg(F.count_distinct("order_id").alias("orders"))
    return (buyers.join(orders, "day")
                  .select("day", "buyers", "new_buyers",
                          (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"), "orders"))


def integrity_audit(units: DataFrame, heads: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily data-quality counts of the landed order tables.

    Rows are first grouped by all their columns (exact repeats collapse with a
    count), then per (day, order), and the two sides meet in one full outer
    join per (day, order) before the per-day sums.
    """
    ids = prices.select("productid").distinct().withColumn("known", F.lit(True))
    ids = broadcast_if_small(ids, rows=prices.count())
    lines = units.groupBy(*units.columns).agg(F.count(F.lit(1)).alias("n"))
    lines = lines.join(ids, lines["product_id"] == ids["productid"], "left")
    line_orders = lines.groupBy("order_date", "order_id").agg(
        F.sum("n").alias("line_rows"), F.count(F.lit(1)).alias("line_distinct"),
        F.sum(F.when(F.col("product_id").isNull(), F.col("n")).otherwise(0)).alias("null_lines"),
        F.sum(F.when(F.col("product_id").isNotNull() & F.col("known").isNull(), F.col("n"))
               .otherwise(0)).alias("unknown_lines"))
    hdrs = heads.groupBy(*heads.columns).agg(F.count(F.lit(1)).alias("n"))
    head_orders = hdrs.groupBy("order_date", "order_id").agg(
        F.sum("n").alias("head_rows"), F.count(F.lit(1)).alias("head_distinct"),
        F.count_distinct("client").alias("clients"))
    both = line_orders.join(head_orders, ["order_date", "order_id"], "full")
    has_l, has_h = F.col("line_rows").isNotNull(), F.col("head_rows").isNotNull()
    agg = both.groupBy("order_date").agg(
        F.count_if(has_h).alias("headers"),
        F.count_if(has_h & ~has_l).alias("headers_without_lines"),
        F.count_if(has_l & ~has_h).alias("lines_without_header"),
        F.count_if(F.col("clients") >= 2).alias("conflicting_headers"),
        F.coalesce(F.sum("null_lines"), F.lit(0)).cast("bigint").alias("null_product_lines"),
        F.coalesce(F.sum("unknown_lines"), F.lit(0)).cast("bigint").alias("unknown_product_lines"),
        F.coalesce(F.sum(F.col("line_rows") - F.col("line_distinct")), F.lit(0)).cast("bigint")
         .alias("repeated_line_rows"),
        F.coalesce(F.sum(F.col("head_rows") - F.col("head_distinct")), F.lit(0)).cast("bigint")
         .alias("repeated_header_rows"))
    return agg.select(day_of_partition("order_date").alias("day"), *agg.columns[1:])


def clean_lines(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): distinct lines with a product, and the lines
    without one.  Both carry ``day`` as a date instead of the string."""
    shaped = units.select("order_id", "product_id", "add_to_cart_order", "reordered",
                          day_of_partition("order_date").alias("day"))
    clean = shaped.where(F.col("product_id").isNotNull()).distinct()
    quarantined = shaped.where(F.col("product_id").isNull())
    return clean, quarantined


def write_clean_lines(units: DataFrame, clean_dir: str, quarantine_dir: str) -> None:
    """Write both tables partitioned by day; rerunning a day replaces that
    day's partitions only, also where the day has no such rows any more."""
    clean, quarantined = clean_lines(units)
    days = (units.groupBy(day_of_partition("order_date").alias("day"))
                 .agg(F.count("product_id").alias("clean"), F.count_if(F.col("product_id").isNull()).alias("quarantined")).collect())
    for df, path, rows in ((clean, clean_dir, "clean"), (quarantined, quarantine_dir, "quarantined")):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("day").parquet(path))
        for day in days:
            if not day[rows] and path_exists(df.sparkSession, f"{path}/day={day.day}"):
                df.drop("day").limit(0).write.mode("overwrite").parquet(f"{path}/day={day.day}")


def late_partitions(heads: DataFrame, reg: DataFrame, login: DataFrame) -> DataFrame:
    """Per table and partition day: rows, rows whose own UTC date is earlier,
    and rows whose own UTC date is later."""
    parts = [heads.select(F.lit("order_heads").alias("table_name"), F.col("order_date").alias("p"),
                          F.col("order_ts").alias("ts")),
             reg.select(F.lit("reg_log").alias("table_name"), F.col("reg_time").alias("p"),
                        F.col("reg_ts").alias("ts")),
             login.select(F.lit("login_log").alias("table_name"), F.col("login_date").alias("p"),
                          F.col("login_ts").alias("ts"))]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    rows = rows.select("table_name", day_of_partition("p").alias("day"), utc_day("ts").alias("own"))
    return rows.groupBy("table_name", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("own") < F.col("day")).alias("earlier"),
        F.count_if(F.col("own") > F.col("day")).alias("later"))


def approx_buyers(heads: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per landed day: estimated distinct buyers (HyperLogLog++ sketch, merged
    across tasks) and exact distinct orders.

    The two run as separate aggregates joined on the day: in one aggregate
    the exact distinct count would key the partial aggregation by (day,
    order) and give every such group its own sketch buffer.
    """
    buyers = heads.groupBy("order_date").agg(
        F.approx_count_distinct("user_name", rsd).cast("double").alias("buyers_estimate"))
    orders = heads.groupBy("order_date").agg(F.count_distinct("order_id").alias("orders"))
    return (buyers.join(orders, "order_date")
                  .select(day_of_partition("order_date").alias("day"), "buyers_estimate", "orders"))


def latest_prices(prices: DataFrame) -> DataFrame:
    """The most recently written row per product (larger price on a tie,
    NULL lowest)."""
    w = Window.partitionBy("productid").orderBy(F.col("updated_at").desc(),
                                                F.col("price").desc_nulls_last())
    return (prices.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
                  .select("productid", "product_name", "price", "updated_at"))


def price_history(prices: DataFrame) -> DataFrame:
    """Validity intervals per product: valid_to is the next row's write time."""
    w = Window.partitionBy("productid").orderBy(F.col("valid_from").asc(),
                                                F.col("price").asc_nulls_first())
    return (prices.select("productid", "price", F.col("updated_at").alias("valid_from"))
                  .withColumn("valid_to", F.lead("valid_from").over(w))
                  .withColumn("is_current", F.col("valid_to").isNull()))


def merge_into_history_table(spark: SparkSession, new_rows: DataFrame, table_dir: str) -> DataFrame:
    """Merge price rows into the history table and return the new version.

    Every merge writes a new ``version=`` snapshot next to the old ones, so a
    reader of the previous version is never disturbed and a failed merge
    leaves the table as it was.  Without a new row nothing is written.
    """
    previous = None
    version = 0
    if path_exists(spark, table_dir):
        versions = spark.read.parquet(table_dir)
        version = versions.agg(F.max("version")).first()[0] or 0
        previous = versions.where(F.col("version") == version).drop("version")
        known = previous.select("productid", "price", F.col("valid_from").alias("updated_at"))
        if new_rows.select("productid", "price", "updated_at").subtract(known).isEmpty():
            return previous
    merged = merge_price_history(previous, new_rows)
    target = f"{table_dir}/version={version + 1}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def merge_price_history(history: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Merge new price rows into a history: rows already present are kept once,
    intervals are recomputed so the previous current row is closed.  Merging
    the same rows again gives the same history."""
    incoming = new_rows.select("productid", "price", F.col("updated_at"))
    if history is not None:
        old = history.select("productid", "price", F.col("valid_from").alias("updated_at"))
        incoming = old.unionByName(incoming)
    return price_history(incoming.distinct())


# ------------------------------------------------------------------- jobs
def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def order_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """One client and reporting platform per landed order."""
    oc = order_clients(_t(spark, data_dir, "order_heads"))
    return oc.select(day_of_partition("order_date").alias("day"), "order_id", "client", "platform")


def priced_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with their header's client and platform and unit price."""
    return priced_lines(_t(spark, data_dir, "order_units"), _t(spark, data_dir, "order_heads"),
                        _t(spark, data_dir, "product_prices"))


def average_order_value_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and average order value per day and platform."""
    return value_by_platform(_t(spark, data_dir, "order_units"), _t(spark, data_dir, "order_heads"),
                             _t(spark, data_dir, "product_prices"))


def daily_product_revenue_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products with the highest revenue per day."""
    return product_revenue_top(_t(spark, data_dir, "order_units"), _t(spark, data_dir, "product_prices"))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders per day had one, two, three or more lines."""
    return basket_sizes(_t(spark, data_dir, "order_units"))


def reorder_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each product's units that were reorders."""
    return reorder_rates(_t(spark, data_dir, "order_units"))


def product_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product this landed week versus the week before."""
    return week_over_week(_t(spark, data_dir, "order_units"))


def buyer_order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, order days and mean days between orders per buyer."""
    return buyer_frequency(_t(spark, data_dir, "order_heads"))


def new_vs_returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's buyers split into first-time and returning."""
    return new_and_returning(_t(spark, data_dir, "order_heads"))


def order_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orphan, empty-order, unknown-product and repeated-row counts."""
    return integrity_audit(_t(spark, data_dir, "order_units"), _t(spark, data_dir, "order_heads"),
                           _t(spark, data_dir, "product_prices"))


def order_lines_clean(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the cleaned order-line table (and the quarantine of lines
    without a product), partitioned by day, and return the clean table."""
    root = table_dir or scoped_dir(spark, "tables", "order_lines", data_dir)
    write_clean_lines(_t(spark, data_dir, "order_units"), f"{root}/clean", f"{root}/quarantine")
    clean = spark.read.parquet(f"{root}/clean")
    return clean.select("order_id", "product_id", "add_to_cart_order", "reordered",
                        F.col("day").cast("date").alias("day"))


def late_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose own time falls on another day than their partition."""
    return late_partitions(_t(spark, data_dir, "order_heads"), _t(spark, data_dir, "reg_log"),
                           _t(spark, data_dir, "login_log"))


def approx_daily_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers and exact orders per landed day."""
    return approx_buyers(_t(spark, data_dir, "order_heads"))


def latest_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current price list."""
    return latest_prices(_t(spark, data_dir, "product_prices"))


def product_price_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the price list into the price history table and return it as
    validity intervals per product."""
    root = table_dir or scoped_dir(spark, "tables", "price_history", data_dir)
    return merge_into_history_table(spark, _t(spark, data_dir, "product_prices"), root)


# ------------------------------------------------------------ reference SQL
ORDER_PLATFORMS_SQL = """
SELECT strptime(order_date, '%Y%m%d')::DATE AS day, order_id, min(client) AS client,
       CASE WHEN min(client) = 'pc' THEN 'pc' WHEN min(client) = 'iOS' THEN 'iOS' ELSE 'android' END AS platform
FROM order_heads GROUP BY order_date, order_id
"""

PRICED_ORDER_LINES_SQL = """
SELECT strptime(u.order_date, '%Y%m%d')::DATE AS day, u.order_id, u.product_id, u.add_to_cart_order,
       h.client, CASE WHEN h.client = 'pc' THEN 'pc' WHEN h.client = 'iOS' THEN 'iOS' ELSE 'android' END AS platform,
       p.price
FROM order_units u JOIN order_heads h ON u.order_id = h.order_id AND u.order_date = h.order_date
LEFT JOIN product_prices p ON p.productid = u.product_id
"""

AVERAGE_ORDER_VALUE_BY_CLIENT_SQL = """
WITH ps AS (SELECT productid, sum(CAST(price AS DECIMAL(38,2))) AS s FROM product_prices GROUP BY 1),
lm AS (SELECT u.order_date, u.order_id, sum(coalesce(ps.s, 0)) AS revenue
       FROM order_units u LEFT JOIN ps ON ps.productid = u.product_id GROUP BY 1, 2),
oc AS (SELECT order_date, order_id, min(client) AS client FROM order_heads GROUP BY 1, 2),
j AS (SELECT lm.order_date, lm.revenue,
             CASE WHEN client = 'pc' THEN 'pc' WHEN client = 'iOS' THEN 'iOS' ELSE 'android' END AS platform
      FROM lm JOIN oc USING (order_date, order_id))
SELECT strptime(order_date, '%Y%m%d')::DATE AS day, platform, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(revenue) AS DOUBLE) AS revenue, CAST(sum(revenue) AS DOUBLE) / count(*) AS aov
FROM j GROUP BY order_date, platform
"""

DAILY_PRODUCT_REVENUE_TOP_SQL = """
WITH ps AS (SELECT productid, sum(CAST(price AS DECIMAL(38,2))) AS s FROM product_prices GROUP BY 1),
c AS (SELECT order_date, product_id, count(*) AS units FROM order_units WHERE product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT c.*, coalesce(ps.s, 0) * units AS revenue,
             row_number() OVER (PARTITION BY order_date ORDER BY coalesce(ps.s, 0) * units DESC, product_id) AS rank
      FROM c LEFT JOIN ps ON ps.productid = c.product_id)
SELECT strptime(order_date, '%Y%m%d')::DATE AS day, CAST(rank AS INTEGER) AS rank, product_id,
       CAST(units AS BIGINT) AS units, CAST(revenue AS DOUBLE) AS revenue
FROM r WHERE rank <= 5
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT strptime(order_date, '%Y%m%d')::DATE AS day, CAST(basket_size AS INTEGER) AS basket_size,
       CAST(count(*) AS BIGINT) AS orders
FROM (SELECT order_date, order_id, count(DISTINCT add_to_cart_order) AS basket_size
      FROM order_units GROUP BY 1, 2) GROUP BY 1, 2
"""

REORDER_RATE_BY_PRODUCT_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE reordered = 1) AS BIGINT) AS reordered_units,
       count(*) FILTER (WHERE reordered = 1) / count(*) AS reorder_rate,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM order_units WHERE product_id IS NOT NULL GROUP BY product_id
"""

PRODUCT_WEEK_OVER_WEEK_SQL = """
WITH u AS (SELECT product_id, strptime(order_date, '%Y%m%d')::DATE AS d FROM order_units),
l AS (SELECT max(d) AS l FROM u),
c AS (SELECT product_id,
             count(*) FILTER (WHERE d BETWEEN l - 6 AND l) AS this_week,
             count(*) FILTER (WHERE d BETWEEN l - 13 AND l - 7) AS last_week
      FROM u, l WHERE product_id IS NOT NULL AND d BETWEEN l - 13 AND l GROUP BY product_id)
SELECT product_id, CAST(this_week AS BIGINT) AS this_week, CAST(last_week AS BIGINT) AS last_week,
       CASE WHEN last_week > 0 THEN (this_week - last_week) / last_week END AS growth
FROM c
"""

BUYER_ORDER_FREQUENCY_SQL = """
WITH f AS (SELECT order_id, min((order_ts, user_name)) AS f FROM order_heads GROUP BY order_id),
o AS (SELECT order_id, f[1] AS ts, f[2] AS user_name FROM f)
SELECT user_name, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS BIGINT) AS order_days,
       min(ts) AS first_order, max(ts) AS last_order,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(ts)) - epoch_us(min(ts))) / 86400e6 / (count(*) - 1) END AS mean_gap_days
FROM o GROUP BY user_name
"""

NEW_VS_RETURNING_BUYERS_SQL = """
WITH h AS (SELECT user_name, order_id, CAST(timezone('UTC', order_ts) AS DATE) AS day FROM order_heads),
f AS (SELECT user_name, min(day) AS first_day FROM h GROUP BY 1),
b AS (SELECT day, count(*) AS buyers, count(*) FILTER (WHERE day = first_day) AS new_buyers
      FROM (SELECT DISTINCT day, user_name FROM h) JOIN f USING (user_name) GROUP BY day),
o AS (SELECT day, count(DISTINCT order_id) AS orders FROM h GROUP BY day)
SELECT day, CAST(buyers AS BIGINT) AS buyers, CAST(new_buyers AS BIGINT) AS new_buyers,
       CAST(buyers - new_buyers AS BIGINT) AS returning_buyers, CAST(orders AS BIGINT) AS orders
FROM b JOIN o USING (day)
"""

ORDER_INTEGRITY_AUDIT_SQL = """
WITH days AS (SELECT order_date FROM order_units UNION SELECT order_date FROM order_heads),
h AS (SELECT order_date, order_id, count(DISTINCT client) AS clients FROM order_heads GROUP BY 1, 2),
l AS (SELECT DISTINCT order_date, order_id FROM order_units),
s AS (SELECT d.order_date,
        (SELECT count(*) FROM h WHERE h.order_date = d.order_date) AS headers,
        (SELECT count(*) FROM h WHERE h.order_date = d.order_date AND NOT EXISTS
            (SELECT 1 FROM l WHERE l.order_date = h.order_date AND l.order_id = h.order_id)) AS headers_without_lines,
        (SELECT count(*) FROM l WHERE l.order_date = d.order_date AND NOT EXISTS
            (SELECT 1 FROM h WHERE l.order_date = h.order_date AND l.order_id = h.order_id)) AS lines_without_header,
        (SELECT count(*) FROM h WHERE h.order_date = d.order_date AND clients >= 2) AS conflicting_headers,
        (SELECT count(*) FROM order_units u WHERE u.order_date = d.order_date AND product_id IS NULL) AS null_product_lines,
        (SELECT count(*) FROM order_units u WHERE u.order_date = d.order_date AND product_id IS NOT NULL
            AND product_id NOT IN (SELECT productid FROM product_prices WHERE productid IS NOT NULL)) AS unknown_product_lines,
        (SELECT count(*) FROM order_units u WHERE u.order_date = d.order_date)
          - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_units u WHERE u.order_date = d.order_date)) AS repeated_line_rows,
        (SELECT count(*) FROM order_heads u WHERE u.order_date = d.order_date)
          - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_heads u WHERE u.order_date = d.order_date)) AS repeated_header_rows
      FROM days d)
SELECT strptime(order_date, '%Y%m%d')::DATE AS day, CAST(headers AS BIGINT) AS headers,
       CAST(headers_without_lines AS BIGINT) AS headers_without_lines,
       CAST(lines_without_header AS BIGINT) AS lines_without_header,
       CAST(conflicting_headers AS BIGINT) AS conflicting_headers,
       CAST(null_product_lines AS BIGINT) AS null_product_lines,
       CAST(unknown_product_lines AS BIGINT) AS unknown_product_lines,
       CAST(repeated_line_rows AS BIGINT) AS repeated_line_rows,
       CAST(repeated_header_rows AS BIGINT) AS repeated_header_rows
FROM s
"""

ORDER_LINES_CLEAN_SQL = """
SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered,
       strptime(order_date, '%Y%m%d')::DATE AS day
FROM order_units WHERE product_id IS NOT NULL
"""

LATE_PARTITION_AUDIT_SQL = """
WITH r AS (
  SELECT 'order_heads' AS table_name, order_date AS p, order_ts AS ts FROM order_heads
  UNION ALL SELECT 'reg_log', reg_time, reg_ts FROM reg_log
  UNION ALL SELECT 'login_log', login_date, login_ts FROM login_log),
d AS (SELECT table_name, strptime(p, '%Y%m%d')::DATE AS day, CAST(timezone('UTC', ts) AS DATE) AS own FROM r)
SELECT table_name, day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE own < day) AS BIGINT) AS earlier,
       CAST(count(*) FILTER (WHERE own > day) AS BIGINT) AS later
FROM d GROUP BY 1, 2
"""

LATEST_PRODUCT_PRICES_SQL = """
SELECT productid, product_name, price, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY productid ORDER BY updated_at DESC, price DESC NULLS LAST) AS r
  FROM product_prices) WHERE r = 1
"""

PRODUCT_PRICE_HISTORY_SQL = """
SELECT productid, price, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY productid ORDER BY updated_at, price NULLS FIRST) AS valid_to,
       lead(updated_at) OVER (PARTITION BY productid ORDER BY updated_at, price NULLS FIRST) IS NULL AS is_current
FROM (SELECT DISTINCT productid, price, updated_at FROM product_prices)
"""
