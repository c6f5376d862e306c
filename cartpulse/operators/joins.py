"""Equi-joins of order lines to headers and prices.

Revenue adds the price of every price-list row whose productid equals the
line's product, so duplicate price rows multiply.  Summing the price list per
product first gives the same money with one row per product, which keeps the
lookup side small and the join one-to-one.  That side is broadcast only after
its row count is checked; beyond the limit Spark shuffles both sides and AQE
splits the skewed product partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Money is added exactly in cents and cast to double once at the end.
MONEY = "decimal(38,2)"

# Largest lookup side, in rows, that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` when its row count (counted unless given) is within the
    limit; otherwise return it unchanged for a shuffled join."""
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df


def price_sums(prices: DataFrame) -> DataFrame:
    """Per productid: the exact sum of its non-NULL prices and its row count."""
    return (prices.groupBy("productid")
                  .agg(F.coalesce(F.sum(F.col("price").cast(MONEY)), F.lit(0).cast(MONEY))
                        .alias("price_sum"),
                       F.count(F.lit(1)).alias("price_rows")))


def price_lookup(prices: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``price_sums`` ready to join, broadcast when the price list is small.

    The raw row count bounds the aggregated one and is read cheaply from the
    parquet footers.
    """
    sums = price_sums(prices)
    return broadcast_if_small(sums, max_rows, rows=prices.count())


def with_price(lines: DataFrame, lookup: DataFrame, product_col: str = "product_id") -> DataFrame:
    """Add ``money``: the line's summed matching prices, 0 when none match."""
    joined = lines.join(lookup, F.col(product_col) == F.col("productid"), "left")
    return (joined.withColumn("money", F.coalesce(F.col("price_sum"), F.lit(0).cast(MONEY)))
                  .drop("productid", "price_sum", "price_rows"))


def lines_with_client(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Pair each line with every header row of the same order and day."""
    h = heads.select("order_id", "order_date", "client")
    return lines.join(h, ["order_id", "order_date"], "inner")
