"""The demand forecast on a held-out week."""

import pytest
from pyspark.sql import functions as F

from cartpulse.plans.demand import daily_units, forecast_demand, product_demand_forecast
from cartpulse.sources.tables import day_of_partition, read_table


@pytest.mark.parametrize("weeks_back", [1, 2])
def test_no_worse_than_repeating_last_week(spark, sf001, weeks_back):
    units = read_table(spark, sf001, "order_units").withColumn("day", day_of_partition("order_date"))
    last = units.agg(F.max("day")).first()[0]
    between = lambda old, new: units.where(F.col("day").between(F.date_sub(F.lit(last), old), F.date_sub(F.lit(last), new))).groupBy("product_id").count()
    end = 7 * weeks_back
    actual, repeated = between(end - 1, end - 7), between(end + 6, end).withColumnRenamed("count", "again")
    error = lambda guess, c: (guess.join(actual, "product_id", "full").agg(
        F.sum(F.abs(F.coalesce(c, F.lit(0)) - F.coalesce("count", F.lit(0))))).first()[0])
    known = units.where(F.col("day") <= F.date_sub(F.lit(last), end)).drop("day")
    assert error(forecast_demand(daily_units(known)), "expected_units") <= error(repeated, "again")


def test_every_product_has_a_number(spark, odd):
    rows = product_demand_forecast(spark, odd).collect()
    known = read_table(spark, odd, "order_units").select("product_id").dropna().distinct().count()
    assert len(rows) == known and all(r.expected_units >= 0 for r in rows)


def test_single_day_and_no_rows(spark):
    rows = spark.createDataFrame([("1", "a", "20260101"), ("2", "a", "20260101")], "order_id string, product_id string, order_date string")
    assert forecast_demand(daily_units(rows)).first().expected_units == pytest.approx(14)
    assert forecast_demand(daily_units(rows.limit(0))).count() == 0
