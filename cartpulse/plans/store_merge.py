"""A persistent store of daily report values keyed by (metric, date).

Each (metric, date) is its own partition.  Merging writes the incoming values
with dynamic partition overwrite: keys that are present are replaced, keys
that are absent are added, and every other key is left alone.  Merging the
same values again, or one day's rerun, therefore never duplicates a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scoped_dir
from ..sources.store import path_exists
from ..sources.tables import read_table
from .daily_reports import active_users_per_day, registrations_per_day


def merge_values(values: DataFrame, store_dir: str) -> None:
    """Upsert (metric, date, value) rows into the store."""
    (values.select("metric", F.col("date").cast("bigint"), F.col("value").cast("bigint"))
        .repartition("metric", "date")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("metric", "date").parquet(store_dir))


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    if not path_exists(spark, store_dir):
        return spark.createDataFrame([], "metric string, date bigint, value bigint")
    df = spark.read.parquet(store_dir)
    return df.select("metric", F.col("date").cast("bigint"), F.col("value").cast("bigint"))


def daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registration and login reports as (metric, date, value) rows."""
    reg = registrations_per_day(read_table(spark, data_dir, "reg_log"))
    dau = active_users_per_day(read_table(spark, data_dir, "login_log"))
    return (reg.select(F.lit("reg").alias("metric"), "date", F.col("regCnt").alias("value"))
               .unionByName(dau.select(F.lit("login").alias("metric"), "date", F.col("dau").alias("value"))))


def report_store_merge(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the registration and login reports of every day into the store
    and return the store's rows."""
    store = store_dir or scoped_dir(spark, "tables", "daily_values", data_dir)
    merge_values(daily_values(spark, data_dir), store)
    return read_store(spark, store)


REPORT_STORE_MERGE_SQL = """
SELECT 'reg' AS metric, CAST(reg_time AS BIGINT) AS date,
       CAST(count(*) FILTER (WHERE log_level = 'INFO') AS BIGINT) AS value
FROM reg_log GROUP BY reg_time
UNION ALL
SELECT 'login', CAST(d.login_date AS BIGINT), CAST(coalesce(i.dau, 0) AS BIGINT)
FROM (SELECT DISTINCT login_date FROM login_log) d
LEFT JOIN (SELECT login_date, count(*) AS dau
           FROM (SELECT DISTINCT * FROM login_log WHERE log_level = 'INFO') GROUP BY login_date) i
USING (login_date)
"""
