"""Merge the many small files that micro-batches leave in a table into few.

A table is partitioned by its keys and ``batch``.  A run copies the rows of
closed days into a new version beside the table, ``<table>_merged/upto=<batch>``,
which counts once it is complete.  Readers take a partition's newest version and
the batches after it.  No file is changed or removed, so a reader that began
earlier ends on what it began with, and a run that breaks off leaves the table as
it was.  Files of batches that a version holds are no longer read; the storage's
own expiry rule may delete them once no old reader is left.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_SIZE = 128 << 20


def _found(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(status.getPath()) for status in files.globStatus(path) or []]


def merged_partitions(spark: SparkSession, path: str, keys: list[str]) -> dict[int, list[str]]:
    """The complete versions that are in use: last batch -> partitions."""
    newest: dict[str, int] = {}
    for run in sorted(int(p.split("/")[-2].removeprefix("upto=")) for p in _found(spark, f"{path}_merged/upto=*/_SUCCESS")):
        for folder in _found(spark, f"{path}_merged/upto={run}/" + "/".join(f"{k}=*" for k in keys)):
            newest["/".join(part.split("=", 1)[1] for part in folder.split("/")[-len(keys):])] = run
    versions: dict[int, list[str]] = {}
    for partition, run in newest.items():
        versions.setdefault(run, []).append(partition)
    return versions


def partition_of(keys: list[str]) -> Column:
    return F.concat_ws("/", *[F.col(k).cast("string") for k in keys])


def spread_partitions(rows: DataFrame, keys: list[str], pieces: dict[str, int], part: Column) -> DataFrame:
    """Bring every partition into as many tasks of its own as ``pieces`` says, so
    that what a task holds doesn't depend on the size of the table.  Rows of a
    partition with the same ``part`` (a number) stay together, and so do those
    with the same ``task``, a column that is added."""
    ends = list(accumulate(pieces.values())) or [1]
    tasks = rows.sparkSession.createDataFrame([(place, end - n, n) for (place, n), end in zip(pieces.items(), ends)],
                                              "place string, first_task int, pieces int")
    return (rows.withColumn("place", partition_of(keys)).withColumn("part", part).join(F.broadcast(tasks), "place")
                .withColumn("task", (F.col("first_task") + F.pmod("part", "pieces")).cast("int"))
                .select(*rows.columns, "task").repartitionById(ends[-1], "task"))


def read_batches(spark: SparkSession, path: str, schema: str, keys: list[str], folders: list[str] | None = None,
                 files: bool = False) -> DataFrame:
    """All rows of a table, or of some of its folders; ``files`` adds the file
    and file_size of every row.  Filters on the keys prune both parts."""
    more = ["*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_size")] if files else ["*"]
    table = spark.read.schema(schema).option("basePath", path).parquet(*(folders or [path])).select(*more)
    versions = merged_partitions(spark, path, keys)
    if not versions:
        return table
    held = lambda test: reduce(or_, [partition_of(keys).isin(parts) & test(F.lit(run)) for run, parts in versions.items()])
    merged = spark.read.schema(schema + ", upto bigint").parquet(f"{path}_merged").select(*more).where(held(lambda run: F.col("upto") == run))
    return table.where(~held(lambda run: F.col("batch") <= run)).unionByName(merged.drop("upto"))


def partition_files(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """Per partition: whether its day is closed (before the table's latest
    day), its records, and the files that a reader meets with their size."""
    rows = read_batches(spark, path, schema, keys, files=True)
    per_file = rows.groupBy(*keys, "file").agg(F.count(F.lit(1)).alias("records"), F.max("file_size").alias("bytes"))
    parts = per_file.groupBy(*keys).agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))
    latest = parts.agg(F.max("day").alias("latest_day"))  # one row
    return parts.crossJoin(F.broadcast(latest)).select(*keys, (F.col("day") < F.col("latest_day")).alias("closed"), "records", "files", "bytes")


def merge_closed_days(spark: SparkSession, path: str, schema: str, keys: list[str]) -> int:
    """Merge every closed partition that has more files than its size needs;
    returns how many were merged."""
    needed = F.ceil(F.col("bytes") / FILE_SIZE)
    crowded = partition_files(spark, path, schema, keys).where(F.col("closed") & (F.col("files") > F.when(needed == 1, 1).otherwise(2 * needed)))
    pieces = {r.place: r.pieces for r in crowded.select(partition_of(keys).alias("place"), needed.alias("pieces")).collect()}  # as many as days and keys
    if not pieces:
        return 0
    rows = read_batches(spark, path, schema, keys)
    last = rows.agg(F.max("batch")).first()[0]
    crowded_rows = rows.where(partition_of(keys).isin(list(pieces)))
    (spread_partitions(crowded_rows, keys, pieces, F.monotonically_increasing_id()).drop("task")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*keys).parquet(f"{path}_merged/upto={last}"))
    return len(pieces)
