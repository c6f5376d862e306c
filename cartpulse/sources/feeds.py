"""Message feeds: batch and streaming reads, and record de-duplication.

A feed row is one delivered broker record.  (topic, partition, offset) names a
record; a redelivery is an exact copy, so keeping any one copy is exact.

For streams, ``stream_feed`` reads landed feed files with a declared schema,
and ``kafka_feed`` reads the broker directly and yields the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import FEED
from .tables import table_path

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per record.  Project and filter before calling this so that the
    shuffle carries only the columns that are still needed."""
    return df.dropDuplicates(key or [c for c in RECORD_KEY if c in df.columns])


# Most partitions ``spread`` makes: enough to parallelise parsing of a small
# input without thousands of near-empty tasks on a large cluster.
SPREAD_MAX_PARTITIONS = 256


def spread(df: DataFrame) -> DataFrame:
    """Spread a small batch input over the cluster's cores before CPU-heavy
    text parsing.

    A feed that landed as one small file is read by one task; it is
    repartitioned to one partition per core (at most
    ``SPREAD_MAX_PARTITIONS``).  An input that the scan already splits into
    at least that many partitions is returned unchanged, so large inputs pay
    no extra shuffle.  Streams are returned unchanged too.
    """
    if df.isStreaming:
        return df
    target = min(df.sparkSession.sparkContext.defaultParallelism, SPREAD_MAX_PARTITIONS)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def feed_files(data_dir: str, name: str) -> str:
    """A path pattern a file stream can watch for one landed feed.

    A file stream needs a folder or a pattern, not a single file; the pattern
    matches the feed whether it landed as one file or as a folder of files.
    """
    return table_path(data_dir, name) + "*"


def stream_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                topics: tuple[str, ...] | None = None) -> DataFrame:
    """Read landed feed files as a stream with the declared record schema."""
    reader = spark.readStream.schema(FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(path)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def kafka_feed(spark: SparkSession, bootstrap_servers: str, topics: str,
               starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Read the broker directly; yields the feed record columns.

    Needs the Kafka connector on the classpath.  Offsets are tracked by the
    query's checkpoint, so a restart resumes where the last batch committed.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"),
                      "topic", "partition", "offset", "timestamp")
