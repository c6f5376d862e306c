"""Units that each product will sell in the coming week.

Many products sell only now and then, so a single week says little about them.
A product's daily level is the mean of all days since its first sale, of which
older ones count less.  A product that is new has had little time to show how
seldom it sells, so its first sale is taken to lie some weeks back at least.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import day_of_partition, read_table


def daily_units(units: DataFrame) -> DataFrame:
    """Units per product and day, and the day's age: 0 on the latest landed day."""
    latest = units.select(F.max(day_of_partition("order_date"))).scalar()
    sold = units.where(F.col("product_id").isNotNull()).groupBy("product_id", "order_date").agg(F.count(F.lit(1)).alias("units"))
    return sold.select("product_id", F.date_diff(latest, day_of_partition("order_date")).alias("age"), "units")


def forecast_demand(daily: DataFrame, horizon: int = 7, half_life: float = 28.0, least_days: int = 21) -> DataFrame:
    """(product_id, expected_units) for the ``horizon`` days after the latest.

    A day's weight halves with every ``half_life`` days of age.
    """
    span = daily.select(F.max("age")).scalar() + 1
    step = 0.5 ** (1 / half_life)
    products = daily.groupBy("product_id").agg(F.sum(F.col("units") * F.pow(F.lit(step), F.col("age"))).alias("sold"), F.max("age").alias("first_sale"))
    days = F.least(F.greatest(F.col("first_sale") + 1, F.lit(least_days)), span)
    weight = (1 - F.pow(F.lit(step), days)) / (1 - step)  # of all these days: a geometric series
    return products.select("product_id", (horizon * F.col("sold") / weight).alias("expected_units"))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected units of every product in the seven days after the last landed day."""
    return forecast_demand(daily_units(read_table(spark, data_dir, "order_units")))
