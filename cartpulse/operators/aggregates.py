"""Aggregates shared by the reports.

All are single ``groupBy`` plans with map-side partial aggregation; distinct
counts are planned by Spark as an aggregate on (keys, value) followed by a
per-key count, so no key's rows meet in one task before they are reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import MONEY

PLATFORMS = ("pc", "iOS")


def count_rows(df: DataFrame, by: list[str], where: Column | None = None, name: str = "n") -> DataFrame:
    """Rows per group, optionally only those matching ``where`` (a group
    without matching rows still gets 0)."""
    value = F.count(F.lit(1)) if where is None else F.count_if(where)
    return df.groupBy(*by).agg(value.alias(name))


def count_distinct_rows(df: DataFrame, by: list[str], where: Column | None = None,
                        name: str = "n") -> DataFrame:
    """Distinct whole rows per group (NULL equals NULL).  Not
    ``countDistinct(*cols)``, which skips rows holding a NULL."""
    row = F.struct(*[F.col(c) for c in df.columns])
    value = row if where is None else F.when(where, row)
    return df.groupBy(*by).agg(F.count_distinct(value).alias(name))


def distinct_orders(df: DataFrame, by: list[str], order_col: str = "order_id") -> DataFrame:
    """One row per (group, order) and the group's order count."""
    return (df.select(*by, order_col).distinct()
              .groupBy(*by).agg(F.count(F.lit(1)).alias("orders")))


def orders_by_client(orders: DataFrame, by: list[str], platform_col: str = "platform") -> DataFrame:
    """Order counts: total, 'pc', 'iOS' and the rest, from one row per order."""
    agg = orders.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_orders"),
        *[F.count_if(F.col(platform_col) == p).alias(f"{p.lower()}_count") for p in PLATFORMS])
    return agg.withColumn("android_count", F.col("total_orders") - F.col("pc_count") - F.col("ios_count"))


def revenue(df: DataFrame, by: list[str], price_col: str = "price") -> DataFrame:
    """Exact sum of prices per group, 0 for a group without priced rows."""
    return df.groupBy(*by).agg(
        F.coalesce(F.sum(F.col(price_col).cast(MONEY)), F.lit(0).cast(MONEY)).alias("money_sum"))


def revenue_by_client(df: DataFrame, by: list[str], price_col: str = "price",
                      client_col: str = "client") -> DataFrame:
    """Revenue for 'pc', 'iOS' and the rest (by subtraction, exact)."""
    price = F.col(price_col).cast(MONEY)
    zero = F.lit(0).cast(MONEY)
    agg = df.groupBy(*by).agg(
        F.coalesce(F.sum(price), zero).alias("money_sum"),
        *[F.coalesce(F.sum(F.when(F.col(client_col) == p, price)), zero).alias(f"{p.lower()}_money")
          for p in PLATFORMS])
    return agg.withColumn("android_money", F.col("money_sum") - F.col("pc_money") - F.col("ios_money"))


def product_sales(lines: DataFrame, by: list[str], product_col: str = "product_id",
                  order_col: str = "order_id") -> DataFrame:
    """Lines with a non-NULL order per (group, product); repeats count."""
    return lines.groupBy(*by, product_col).agg(F.count(order_col).alias("sells"))


def mean_by_host(df: DataFrame, gauges: list[str], by: list[Column | str],
                 host_col: str = "hostname") -> DataFrame:
    """Per-(group, host) means; Spark keeps (sum, count) partials per task."""
    return df.groupBy(*by, host_col).agg(*[F.avg(g).alias(g) for g in gauges])


def fill_empty_periods(result: DataFrame, spine: DataFrame, key: str, values: list[str],
                       mode: str = "zero") -> DataFrame:
    """Give every period of ``spine`` a row.

    ``mode="zero"`` fills counts and sums with 0; ``mode="last"`` carries the
    latest earlier value forward (running totals).  The spine is one row per
    period (a calendar of days or windows), so its size is bounded by time.
    """
    joined = spine.join(result, key, "left")
    if mode == "zero":
        return joined.na.fill(0, values)
    from pyspark.sql import Window
    w = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(key, *[F.coalesce(F.last(v, ignorenulls=True).over(w), F.lit(0)).alias(v)
                                for v in values])
