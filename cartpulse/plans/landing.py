"""Load the landing tables into the catalog, partitioned by day, so that the
nightly reports can read them by name (``catalog:<schema>`` as their data
folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scoped_dir
from ..sources.tables import CATALOG, day_of_partition, read_table

# Landing tables and the column that names a row's day partition.
PARTITIONS = {"reg_log": "reg_time", "login_log": "login_date", "order_units": "order_date",
              "order_heads": "order_date", "product_prices": None}


def load_table(rows: DataFrame, schema: str, name: str, root: str) -> None:
    """Write ``rows`` to a catalog table whose files lie under ``root``.  Days
    present in ``rows`` are replaced, other days stay; an unpartitioned table
    is replaced whole."""
    spark, day, table = rows.sparkSession, PARTITIONS[name], f"{schema}.{name}"
    if day and spark.catalog.tableExists(table):
        columns = spark.table(table).columns
        (rows.select(*columns).hint("rebalance", day).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").insertInto(table))
    else:
        writer = (rows.hint("rebalance", day) if day else rows).write.format("parquet").mode("overwrite")
        writer = writer.option("path", f"{root}/{name}")
        (writer.partitionBy(day) if day else writer).saveAsTable(table)


def landing_catalog_load(spark: SparkSession, data_dir: str, schema: str | None = None) -> DataFrame:
    """Load the five landing tables and count what their catalog tables hold
    per partition day.  Without a ``schema``, each data folder has its own."""
    root = scoped_dir(spark, "tables", "landing", data_dir, schema or "")
    schema = schema or root.rpartition("/")[2].replace("-", "_")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    counts = []
    for name, day in PARTITIONS.items():
        load_table(read_table(spark, data_dir, name), schema, name, root)
        loaded = read_table(spark, CATALOG + schema, name)
        key = day_of_partition(day) if day else F.lit(None).cast("date")
        counts.append(loaded.groupBy(key.alias("day")).agg(F.count(F.lit(1)).alias("rows"))
                            .select(F.lit(name).alias("table_name"), "day", "rows"))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


LANDING_CATALOG_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, " + (f"CAST(strptime({day}, '%Y%m%d') AS DATE)" if day else "CAST(NULL AS DATE)")
    + f" AS day, count(*) AS rows FROM {name} GROUP BY ALL" for name, day in PARTITIONS.items())
