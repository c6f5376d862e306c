"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# White space that separates words, as a regular expression class.
SPACE = r"[\x20\x09-\x0D]"

# Keys that order rows within a group lie in [0, 2^KEY_BITS).
KEY_BITS = 40


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def text_of(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def checkpoint_folder(spark: SparkSession) -> str:
    """This session's part of the shared folder that spark.checkpoint.dir names."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for tables that end with the session, on shared storage."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(checkpoint_folder(spark), name)
    files = path.getFileSystem(context._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return path.toString()


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def order_key(*cols: str | Column, seed: int = 0) -> Column:
    """A reproducible pseudo-random key per row, in [0, 2^KEY_BITS)."""
    return F.pmod(F.xxhash64(*cols, F.lit(seed)), F.lit(1 << KEY_BITS))


def with_sum_before(df: DataFrame, group: str, key: str, ties: list[str], value: str, rows: int,
                    name: str, rows_per_range: int = 20_000) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come before this
    one in its group, ordered by ``key`` and then ``ties``.

    Keys must be spread evenly over [0, 2^KEY_BITS).  They are cut into ranges
    of about ``rows_per_range`` rows; sums run inside each range and the
    ranges' totals are added up separately, so a group of any size is spread
    over many tasks.  ``group`` must not hold nulls.
    """
    ranges = max(1, -(-rows // rows_per_range))
    part = free_name(df, "key_range")
    cut = df.withColumn(part, F.floor(F.col(key) / F.lit(float(1 << KEY_BITS)) * ranges).cast("int"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = (cut.groupBy(group, part).agg(F.sum(value).alias("range_total"))
                 .select(F.col(group).alias("range_group"), F.col(part).alias("range_no"),
                         F.coalesce(F.sum("range_total").over(earlier), F.lit(0)).alias("range_before")))
    inside = Window.partitionBy(group, part).orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    summed = cut.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = summed.join(totals, (F.col(group) == F.col("range_group")) & (F.col(part) == F.col("range_no")))
    return (joined.withColumn(name, F.col(name) + F.col("range_before"))
                  .drop(part, "range_group", "range_no", "range_before"))
