"""Market-basket analytics over all landed order lines.

A basket is the set of distinct non-NULL products of one order id over all
days.  Pair and itemset counting never emits every pair of every basket:

* ``top_pairs`` first bounds the support of the 100th best pair from below
  with the pairs of the best-selling items, then pairs only items whose own
  support reaches that bound.  A pair's support never exceeds either item's,
  so every pair that can rank is counted, exactly.
* ``frequent_itemsets`` uses Spark ML's parallel FP-Growth, which grows
  itemsets from conditional trees partitioned by item.

Inputs read several times are checkpointed to the shared checkpoint folder:
computed once, and kept through the loss of an executor.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

SEED_ITEMS = 32


def basket_items(units: DataFrame) -> DataFrame:
    """(order_id, product_id): each product once per order."""
    return units.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()


def pair_supports(items: DataFrame) -> DataFrame:
    """(product_a, product_b, support) for a < b over the given basket items."""
    a = items.select("order_id", F.col("product_id").alias("product_a"))
    b = items.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("support"))


def top_pairs(units: DataFrame, n: int = 100, seed_items: int = SEED_ITEMS) -> DataFrame:
    """The ``n`` pairs with the largest support, ties by product ids, with lift."""
    items = basket_items(units).checkpoint()
    support = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = items.select(F.count_distinct("order_id")).scalar()
    seeds = support.orderBy(F.col("orders").desc(), F.col("product_id")).limit(seed_items)
    seed_pairs = pair_supports(items.join(F.broadcast(seeds.select("product_id")), "product_id"))
    ranked_seed = seed_pairs.orderBy(F.col("support").desc()).limit(n)
    bound_row = ranked_seed.agg(F.count(F.lit(1)).alias("k"), F.min("support").alias("s")).first()
    bound = int(bound_row.s) if bound_row.k == n else 1
    frequent = support.where(F.col("orders") >= bound).select("product_id")
    pairs = pair_supports(items.join(frequent, "product_id")).where(F.col("support") >= bound)
    best = pairs.orderBy(F.col("support").desc(), "product_a", "product_b").limit(n)
    sa = support.select(F.col("product_id").alias("product_a"), F.col("orders").alias("oa"))
    sb = support.select(F.col("product_id").alias("product_b"), F.col("orders").alias("ob"))
    out = best.join(sa, "product_a").join(sb, "product_b")
    return out.select("product_a", "product_b", "support",
                      (F.col("support").cast("double") / F.col("oa") * total / F.col("ob")).alias("lift"))


def frequent_itemsets_of(units: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Every itemset held by at least ``min_share`` of the non-empty baskets."""
    baskets = basket_items(units).groupBy("order_id").agg(F.collect_list("product_id").alias("items"))
    baskets = baskets.checkpoint()
    n = baskets.count()
    # ceil(min_share * n) in exact arithmetic: 0.01 * n in floating point can
    # land just above an integer and raise the threshold by one
    min_count = math.ceil(Fraction(str(min_share)) * n)
    if n == 0:
        return baskets.sparkSession.createDataFrame(
            [], "items array<string>, size int, support bigint, frequency double")
    # FP-Growth keeps itemsets with count >= ceil(minSupport * n); half a basket
    # below min_count makes that ceiling exactly min_count
    model = FPGrowth(itemsCol="items", minSupport=(max(min_count, 1) - 0.5) / n, minConfidence=1.0).fit(baskets)
    found = model.freqItemsets
    return found.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                        F.col("freq").cast("bigint").alias("support"), (F.col("freq") / F.lit(n)).alias("frequency"))


# ------------------------------------------------------------------- jobs
def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 product pairs most often bought in the same order."""
    return top_pairs(read_table(spark, data_dir, "order_units"))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All product sets bought together in at least 1% of orders."""
    return frequent_itemsets_of(read_table(spark, data_dir, "order_units"))


# ------------------------------------------------------------ reference SQL
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_units WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS support
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2),
t AS (SELECT * FROM p ORDER BY support DESC, product_a, product_b LIMIT 100)
SELECT product_a, product_b, CAST(support AS BIGINT) AS support,
       support * n.n / (sa.orders * sb.orders) AS lift
FROM t, n, s sa, s sb WHERE sa.product_id = t.product_a AND sb.product_id = t.product_b
"""
