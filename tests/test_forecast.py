"""The forecast is no worse than last week's mean on held-out days."""

import datetime as dt

from pyspark.sql import functions as F

from cartpulse.plans.forecast import daily_orders, forecast_orders
from cartpulse.sources.tables import read_table


def test_holdout_accuracy(spark, sf001):
    hist = daily_orders(read_table(spark, sf001, "order_heads")).persist()
    last = hist.agg(F.max("day")).first()[0]
    cut = last - dt.timedelta(days=7)
    fc = forecast_orders(hist, last_day=cut)
    truth = hist.where(F.col("day") > F.lit(cut))
    joined = fc.join(truth, ["day", "platform"]).collect()
    assert len(joined) == 21
    err = sum(abs(r.forecast_orders - r.orders) for r in joined) / sum(r.orders for r in joined)
    flat = {r.platform: r.m for r in hist.where((F.col("day") <= F.lit(cut)) &
                                                (F.col("day") > F.lit(cut - dt.timedelta(days=7))))
            .groupBy("platform").agg(F.avg("orders").alias("m")).collect()}
    flat_err = sum(abs(flat[r.platform] - r.orders) for r in joined) / sum(r.orders for r in joined)
    assert err < 0.35
    assert err <= flat_err
    assert all(r.lower <= r.forecast_orders <= r.upper for r in fc.collect())
