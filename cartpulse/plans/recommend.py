"""Merchandising models: product clusters and per-buyer recommendations.

Clusters are Spark ML's k-means over positions that products take by the baskets
they share.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..sources.tables import read_table
from .baskets import basket_items

# Most products whose positions (some 150 bytes each) go to every task.
POSITIONS_LIMIT = 500_000


# ------------------------------------------------------------------ clusters
def product_positions(items: DataFrame, dimensions: int = 16, rounds: int = 4) -> DataFrame:
    """(product_id, position): products that share baskets lie near each other.

    Positions start at random.  In every round a basket moves to the middle of
    its products, then each product to the middle of its baskets; at last the
    middle of all products becomes the origin.  No pair of products is ever a
    row, so the work is linear in the order lines, however large a basket.
    """
    axes = [f"x{i}" for i in range(dimensions)]
    middle = [F.avg(x).alias(x) for x in axes]
    products = items.select("product_id").distinct()
    known = products.count()
    products = products.select("product_id", *[(F.xxhash64("product_id", F.lit(i)) / F.lit(2.0 ** 63)).alias(x) for i, x in enumerate(axes)])
    for _ in range(rounds):
        baskets = items.join(broadcast_if_small(products, POSITIONS_LIMIT, known), "product_id").groupBy("order_id").agg(*middle)
        products = items.join(baskets, "order_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"), *middle)
    products = products.checkpoint()
    origin = products.agg(*[(F.sum(F.col(x) * F.col("orders")) / F.sum("orders")).alias(x) for x in axes]).first()
    return products.select("product_id", array_to_vector(F.array(*[F.col(x) - F.lit(origin[x]) for x in axes])).alias("position"))


def product_clusters(units: DataFrame, k: int = 8) -> DataFrame:
    """(product_id, cluster, orders): all products, in at most ``k`` groups that
    tend to share baskets.  A product never bought with another has a NULL
    cluster."""
    items = basket_items(units).checkpoint()
    shared = items.groupBy("order_id").count().where("count > 1").select("order_id")
    positions = product_positions(items.join(shared, "order_id").checkpoint())
    support = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    if positions.isEmpty():
        return support.select("product_id", F.lit(None).cast("int").alias("cluster"), "orders")
    # Directions matter: a product's distance from the middle only tells how rare it is.
    model = KMeans(k=k, seed=1, maxIter=20, featuresCol="direction", predictionCol="cluster")
    placed = Normalizer(inputCol="position", outputCol="direction").transform(positions)
    clusters = model.fit(placed).transform(placed).select("product_id", "cluster")
    return support.join(clusters, "product_id", "left").select("product_id", F.col("cluster").cast("int"), "orders")


# ----------------------------------------------------------- recommendations
def recommendations(units: DataFrame, heads: DataFrame, n: int = 10,
                    prior_orders: float = 20.0) -> DataFrame:
    """(user_name, rank, product_id, score): ``n`` products per buyer.

    A product's score estimates the chance that it is in the buyer's next
    order: the share of the buyer's own orders that hold it, where the whole
    shop's share counts as ``prior_orders`` further orders.  Buyers thus see
    more of their own reorders the more often they have bought.

    A product the buyer never bought scores by popularity alone, so the best
    ``n`` of those are the first ``n`` unowned products in popularity order,
    all within the ``n + owned`` most popular.  Candidates are therefore the
    buyer's own products and that many popular ones: the ranking is exact, and
    a buyer's candidates grow only with their own history.  The popularity
    order is a scalar subquery (at most ``n`` + the largest history, bounded
    by the catalog) sliced per buyer, so no join multiplies buyers by products.
    """
    baskets = basket_items(units)
    buyers = heads.where(F.col("user_name").isNotNull()).select("order_id", "user_name").distinct()
    bought = baskets.join(buyers, "order_id")
    own = bought.groupBy("user_name", "product_id").agg(F.count(F.lit(1)).alias("own"))
    history = bought.groupBy("user_name").agg(F.count_distinct("order_id").alias("orders"),
                                              F.count_distinct("product_id").alias("owned"))
    total = baskets.select(F.count_distinct("order_id")).scalar()
    popularity = baskets.groupBy("product_id").agg((F.count(F.lit(1)) / total).alias("popularity"))
    depth = n + (history.agg(F.max("owned")).first()[0] or 0)
    order = (popularity.orderBy(F.col("popularity").desc(), "product_id").limit(depth)
                       .select(F.collect_list("product_id")).scalar())
    popular = history.select("user_name", F.explode(F.slice(order, 1, F.col("owned").cast("int") + n)).alias("product_id"),
                             F.lit(0).cast("long").alias("own"))
    cand = own.unionByName(popular).groupBy("user_name", "product_id").agg(F.max("own").alias("own"))
    scored = cand.join(popularity, "product_id").join(history.select("user_name", "orders"), "user_name").withColumn(
        "score", (F.col("own") + prior_orders * F.col("popularity")) / (F.col("orders") + prior_orders))
    w = Window.partitionBy("user_name").orderBy(F.col("score").desc(), F.col("product_id"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("user_name", F.col("rank").cast("int"), "product_id", "score")


# ------------------------------------------------------------------- jobs
def product_basket_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products grouped into clusters of items that share baskets."""
    return product_clusters(read_table(spark, data_dir, "order_units"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommended products per buyer."""
    return recommendations(read_table(spark, data_dir, "order_units"), read_table(spark, data_dir, "order_heads"))
