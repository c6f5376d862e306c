"""Clusters separate made-up baskets; recommendations hold up on held-out orders."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from cartpulse.plans.baskets import basket_items
from cartpulse.plans.recommend import product_clusters, recommendations
from cartpulse.sources.tables import read_table


def test_clusters_split_disjoint_baskets(spark):
    # made-up baskets: two groups of products that are never bought together
    rows = []
    for i in range(40):
        group = ["a", "b", "c"] if i % 2 else ["x", "y", "z"]
        rows += [(f"o{i}", p) for p in group]
    units = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {r.product_id: r.cluster for r in product_clusters(units, k=2).collect()}
    assert set(got) == {"a", "b", "c", "x", "y", "z"}
    assert got["a"] == got["b"] == got["c"] != got["x"] == got["y"] == got["z"]


def test_every_product_is_clustered(spark, sf001):
    units = read_table(spark, sf001, "order_units")
    got = product_clusters(units).collect()
    assert {r.product_id for r in got} == {r[0] for r in units.where("product_id is not null").select("product_id").distinct().collect()}
    assert len({r.product_id for r in got}) == len(got)


def test_clusters_share_baskets_more_than_chance(spark, sf001):
    items = basket_items(read_table(spark, sf001, "order_units")).toPandas()
    clusters = product_clusters(read_table(spark, sf001, "order_units")).toPandas()
    assert clusters.groupby("cluster").size().max() < len(clusters) / 2
    sizes = items.groupby("order_id").size()
    placed = items[items.order_id.isin(sizes.index[sizes > 1])].merge(clusters, on="product_id")
    pairs = lambda n: (n * (n - 1)).sum()
    within = pairs(placed.groupby(["order_id", "cluster"]).size()) / pairs(placed.groupby("order_id").size())
    share = lambda key: ((placed.groupby(key).size() / len(placed)) ** 2).sum()
    same = share("product_id")  # no basket holds a product twice
    assert within > 1.05 * (share("cluster") - same) / (1 - same)


def test_no_shared_baskets(spark):
    units = spark.createDataFrame([("o1", "a"), ("o2", "b"), ("o2", None)], "order_id string, product_id string")
    assert {(r.product_id, r.cluster, r.orders) for r in product_clusters(units).collect()} == {("a", None, 1), ("b", None, 1)}
    assert product_clusters(units.limit(0)).count() == 0


def test_recommendations_beat_nothing_and_match_popularity(spark, sf001):
    units, heads = read_table(spark, sf001, "order_units"), read_table(spark, sf001, "order_heads")
    first = heads.groupBy("order_id").agg(F.min(F.struct("order_ts", "user_name")).alias("f")).select(
        "order_id", "f.order_ts", "f.user_name")
    w = Window.partitionBy("user_name").orderBy(F.col("order_ts").desc())
    last = first.withColumn("r", F.row_number().over(w)).where("r = 1").select("order_id", "user_name")
    train = units.join(last.select("order_id"), "order_id", "left_anti")
    recs = recommendations(train, heads).persist()
    shape = recs.groupBy("user_name").agg(F.count("*").alias("n"), F.min("rank").alias("lo"),
                                          F.max("rank").alias("hi")).collect()
    assert all(r.n == 10 and r.lo == 1 and r.hi == 10 for r in shape)
    warm = recs.select("user_name").distinct()
    truth = units.join(last, "order_id").join(warm, "user_name").select("user_name", "product_id").distinct()
    users = truth.select("user_name").distinct().count()
    hits = truth.join(recs, ["user_name", "product_id"]).select("user_name").distinct().count()
    pop = (train.where("product_id is not null").select("order_id", "product_id").distinct()
                .groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(10))
    pop_hits = truth.join(pop, "product_id").select("user_name").distinct().count()
    assert users > 100
    assert hits / users >= pop_hits / users - 0.01
    assert hits / users > 0.2
    lists = recs.groupBy("user_name").agg(F.sort_array(F.collect_set("product_id")).alias("p"))
    assert lists.select("p").distinct().count() > 100


def test_recommendations_equal_scoring_every_product(spark):
    # made-up orders: buyer "b1" owns most of the popular products
    units, heads = [], []
    popular = [f"p{i:02d}" for i in range(30)]
    for i in range(60):
        order = f"o{i}"
        user = "b1" if i < 25 else f"u{i % 7}"
        heads.append((order, user, None, None, "20240101"))
        basket = popular[: 1 + (i * 7) % 30] if user != "b1" else popular[i % 25: i % 25 + 2]
        units += [(order, p, k + 1, 0, "20240101") for k, p in enumerate(basket)]
    u = spark.createDataFrame(units, "order_id string, product_id string, add_to_cart_order int, "
                                     "reordered int, order_date string")
    h = spark.createDataFrame(heads, "order_id string, user_name string, client string, "
                                     "order_ts timestamp, order_date string")
    got = {}
    for r in recommendations(u, h, n=5).collect():
        got.setdefault(r.user_name, []).append((r.rank, r.product_id))
    # brute force over every product
    n_orders = len(heads)
    baskets = {}
    for order, product, *_ in units:
        baskets.setdefault(product, set()).add(order)
    pop = {p: len(o) / n_orders for p, o in baskets.items()}
    buyer = {o: usr for o, usr, *_ in heads}
    own = {}
    for order, product, *_ in units:
        own.setdefault(buyer[order], {}).setdefault(product, set()).add(order)
    for user, products in own.items():
        orders = len(set().union(*products.values()))
        scores = {p: (len(products.get(p, ())) + 20 * pop[p]) / (orders + 20) for p in pop}
        want = sorted(scores, key=lambda p: (-scores[p], p))[:5]
        assert [p for _, p in sorted(got[user])] == want, user
