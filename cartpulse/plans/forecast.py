"""Next week's daily order counts per platform from the landed history.

The forecast is the daily level times a shrunk weekday index, with a band of
two standard deviations of the daily counts.  All landed days count, older ones
less.  Everything runs on per-day aggregates, whose size is bounded by the
calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import day_of_partition, read_table
from .orders import order_clients

PLATFORMS = ("pc", "iOS", "android")


def daily_orders(heads: DataFrame) -> DataFrame:
    """(day, platform, orders): distinct landed orders per day and platform,
    zero where a platform had none on a landed day."""
    oc = order_clients(heads).select(day_of_partition("order_date").alias("day"), "platform")
    counts = oc.groupBy("day", "platform").agg(F.count(F.lit(1)).alias("orders"))
    grid = (oc.select("day").distinct()
              .select("day", F.explode(F.array(*[F.lit(p) for p in PLATFORMS])).alias("platform")))
    return grid.join(counts, ["day", "platform"], "left").na.fill(0, ["orders"])


def forecast_orders(history: DataFrame, horizon: int = 7, half_life: float = 28.0,
                    last_day=None, shrink: float = 8.0) -> DataFrame:
    """(day, platform, forecast_orders, lower, upper) for the ``horizon`` days
    after the last landed day (or after ``last_day``).

    forecast = mean daily orders x weekday index.  In every mean a day's weight
    halves with each ``half_life`` days of age.  The index (same-weekday mean /
    daily mean) is shrunk towards 1 by ``w / (w + shrink)``, where ``w`` is the
    weight of the same weekdays, so that noise in a few weeks of data does not
    pass for seasonality.
    """
    last = F.lit(last_day).cast("date") if last_day is not None else history.select(F.max("day")).scalar()
    past = history.where(F.col("day") <= last).withColumn("weight", F.pow(F.lit(0.5), F.date_diff(last, "day") / half_life))
    mean = lambda c: F.sum(F.col("weight") * c) / F.sum("weight")
    level = past.groupBy("platform").agg(mean(F.col("orders")).alias("daily"), mean(F.col("orders") ** 2).alias("square"))
    same = past.groupBy("platform", F.weekday("day").alias("weekday")).agg(
        mean(F.col("orders")).alias("usual"), F.sum("weight").alias("w"))
    targets = (level.withColumn("day", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))))
                    .withColumn("weekday", F.weekday("day")))
    raw = F.when(F.col("daily") > 0, F.col("usual") / F.col("daily")).otherwise(F.lit(1.0))
    index = F.coalesce(1 + (raw - 1) * F.col("w") / (F.col("w") + shrink), F.lit(1.0))
    forecast, band = F.col("daily") * index, 2 * F.sqrt(F.greatest(F.col("square") - F.col("daily") ** 2, F.lit(0.0)))
    return targets.join(same, ["platform", "weekday"], "left").select(
        "day", "platform", forecast.alias("forecast_orders"), F.greatest(forecast - band, F.lit(0.0)).alias("lower"),
        (forecast + band).alias("upper"))


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of daily orders per platform for the week after the last
    landed day."""
    return forecast_orders(daily_orders(read_table(spark, data_dir, "order_heads")))
