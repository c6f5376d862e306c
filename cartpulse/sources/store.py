"""Report stores: idempotent document sinks keyed by metric, day and batch.

A store is a folder per metric, partitioned by ``day`` (a yyyyMMdd number).
Batch reports replace whole day partitions, so a rerun or backfill of a day
overwrites that day's documents instead of adding copies.  Stream jobs write
each micro-batch under ``day=/batch=``; a batch that is retried after a
failure overwrites exactly its own partitions, and readers take the latest
batch's row for each key.  This is the upsert the reports need without a
table format that supports MERGE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .compaction import merge_closed_days, read_batches


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class ReportStore:
    """Documents of many metrics under one root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, metric: str) -> str:
        return f"{self.root}/{metric}"

    def exists(self, spark: SparkSession, metric: str) -> bool:
        return path_exists(spark, self.path(metric))

    def replace_days(self, df: DataFrame, metric: str, day_col: str = "day") -> None:
        """Write a batch report; the days present in ``df`` are replaced.

        Report documents are a few rows per day, so each day is written by
        one task as one file.
        """
        (df.repartition(day_col).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(day_col)
           .parquet(self.path(metric)))

    def write_batch(self, df: DataFrame, metric: str, batch_id: int,
                    day_col: str = "day") -> None:
        """Write one micro-batch's documents; a retry of the batch replaces them.

        Rows are grouped by day first, so that small batches leave one file per
        day; days with many rows are split over tasks.
        """
        (df.withColumn("batch", F.lit(int(batch_id)).cast("bigint"))
           .hint("rebalance", day_col)
           .write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(day_col, "batch")
           .parquet(self.path(metric)))

    def read(self, spark: SparkSession, metric: str, schema: str | None = None,
             days: list[int] | None = None) -> DataFrame:
        """All documents of a metric, or those of some days, whose folders alone
        are then listed.  With ``schema`` (the documents' columns including
        ``day`` and ``batch``), a metric without documents yet reads as an empty
        DataFrame instead of failing."""
        if schema is not None:
            root = self.path(metric)
            paths = [root] if days is None else [f"{root}/day={d}" for d in sorted(days)]
            paths = [p for p in paths if path_exists(spark, p)]
            if not paths:
                return spark.createDataFrame([], schema)
            return read_batches(spark, root, schema, ["day"], paths)
        df = spark.read.parquet(self.path(metric))
        if "day" in df.columns:
            df = df.withColumn("day", F.col("day").cast("bigint"))
        if "batch" in df.columns:
            df = df.withColumn("batch", F.col("batch").cast("bigint"))
        return df

    def read_days(self, spark: SparkSession, metric: str, schema: str) -> DataFrame:
        """The documents that ``replace_days`` has written; none before that."""
        if not self.exists(spark, metric):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path(metric))

    def merge_closed_days(self, spark: SparkSession, metric: str, schema: str) -> int:
        """Merge the files of the days before the latest one; ``schema`` is
        that of ``read``.  Returns how many days were merged."""
        return merge_closed_days(spark, self.path(metric), schema, ["day"])

    def has_documents(self, spark: SparkSession, metric: str) -> bool:
        """True when the metric folder holds at least one data file."""
        if not self.exists(spark, metric):
            return False
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(metric))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(path, True)
        while files.hasNext():
            if files.next().getPath().getName().endswith(".parquet"):
                return True
        return False

    def latest(self, spark: SparkSession, metric: str, key: list[str],
               before_batch: int | None = None, schema: str | None = None) -> DataFrame:
        """The newest document per key, optionally only from earlier batches."""
        df = self.read(spark, metric, schema)
        if before_batch is not None:
            df = df.where(F.col("batch") < F.lit(int(before_batch)))
        return latest_per_key(df, key)


def latest_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep the row of the largest ``batch`` per key and drop the batch column."""
    w = Window.partitionBy(*key).orderBy(F.col("batch").desc())
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank", "batch"))
