"""Starting stream jobs with a durable checkpoint and an idempotent sink.

Every job writes through ``foreachBatch`` into a ``ReportStore``: a retried
micro-batch overwrites exactly its own partitions, and the checkpoint records
source offsets and operator state, so a stopped job resumes with no record
lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import day_key, utc_day
from ..session import scoped_dir
from ..sources.feeds import RECORD_KEY
from ..sources.store import ReportStore

# Bump when a job's state layout changes so that old checkpoints are not reused.
STATE_VERSION = "6"

# The records that a job has counted.
COUNTED = "topic string, partition int, offset bigint, day bigint, batch bigint"

# Session setting for the partitions in which a job's micro-batches are shuffled;
# fixed when the job first starts.  Unset, a job takes one per core seen at that moment.
STATE_PARTITIONS = "cartpulse.state.partitions"


class StreamJob:
    """Folders of one job over one input: checkpoint and report store."""

    def __init__(self, spark: SparkSession, name: str, source: str,
                 checkpoint: str | None = None, store_dir: str | None = None,
                 state_partitions: int | None = None):
        self.spark = spark
        self.name = name
        # Partitions of the query's state, fixed in the checkpoint on first
        # start; one per core of the cluster unless given.
        self.state_partitions = state_partitions or int(
            spark.conf.get(STATE_PARTITIONS, None) or spark.sparkContext.defaultParallelism)
        self.checkpoint = checkpoint or scoped_dir(spark, "checkpoints", name, source, STATE_VERSION)
        self.store = ReportStore(store_dir or scoped_dir(spark, "store", name, source, STATE_VERSION))

    def start(self, df: DataFrame, sink: Callable[[DataFrame, int], None],
              trigger: str | None = None, output_mode: str = "update") -> StreamingQuery:
        """Start the query.  ``trigger=None`` processes what is available and
        stops; otherwise it is a processing-time interval such as '10 seconds'."""
        writer = (df.writeStream.outputMode(output_mode)
                    .option("checkpointLocation", self.checkpoint)
                    .queryName(f"{self.name}-{abs(hash(self.checkpoint)) % 10**8}")
                    .foreachBatch(sink))
        writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
        # The query copies the session's settings when it starts, so the state
        # partition count is set only around the start.
        previous = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.spark.conf.set("spark.sql.shuffle.partitions", str(self.state_partitions))
        try:
            return writer.start()
        finally:
            self.spark.conf.set("spark.sql.shuffle.partitions", previous)

    def start_counting(self, feed: DataFrame, write: Callable[[DataFrame, int, list[int]], None],
                       trigger: str | None = None) -> StreamingQuery:
        """Start a job that hands every record to ``write`` once, with the batch
        id and the UTC days (yyyyMMdd) that the batch touches.

        What has been counted is a table of record keys by day, of which a
        micro-batch reads the days that it touches.  So the stream itself holds
        no state, and a record counts however late it arrives.  A retried batch
        replaces its own rows.
        """
        def sink(batch: DataFrame, batch_id: int) -> None:
            records = batch.dropDuplicates(RECORD_KEY).withColumn("day", day_key(utc_day("timestamp"))).persist()
            new = None
            try:
                days = [r.day for r in records.select("day").distinct().collect()]  # few: the days of one batch
                counted = self.store.read(self.spark, "counted", COUNTED, days).where(F.col("batch") < batch_id)
                new = records.join(counted.select(*RECORD_KEY), RECORD_KEY, "left_anti").persist() if batch_id else records
                self.store.write_batch(new.select(*RECORD_KEY, "day"), "counted", batch_id)
                write(new, batch_id, days)
            finally:
                for df in (records, new):
                    if df is not None:
                        df.unpersist()
        return self.start(feed, sink, trigger, "append")

    def run_available(self, df: DataFrame, sink: Callable[[DataFrame, int], None],
                      output_mode: str = "update") -> None:
        """Process everything the source holds now, then return."""
        query = self.start(df, sink, None, output_mode)
        query.awaitTermination()
