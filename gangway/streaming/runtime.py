"""Shared streaming utilities: checkpointed query startup, sinks and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gangway.session import session_settings
from gangway.sources.files import exists

# RocksDB keeps state on executor disks instead of the heap, and changelog checkpointing uploads
# only changes. Row tracking for progress metrics is off because it costs an extra lookup per write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under one folder.

    A new job created on the same folder resumes from the existing checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self,
        source_df: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query.

        With a `trigger_interval` such as '10 seconds', the query runs until stopped. Otherwise it
        processes the available data and terminates.

        `state_partitions` defaults to the session's shuffle partition count and cannot be changed
        after the first run.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer(source_df).trigger(**trigger)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")

        # A query copies the session config when it starts. User-set values take precedence.
        spark = source_df.sparkSession
        settings = {
            name: spark.conf.get(name, value) for name, value in STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with session_settings(spark, settings):
            return writer.start()

    def catch_up(
        self, source_df: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        query = self.start(source_df, state_partitions=state_partitions)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    @abstractmethod
    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink, without a trigger or checkpoint location."""


def has_checkpoint(spark: SparkSession, folder: str) -> bool:
    """Return whether the job's folder contains a checkpoint to resume from."""
    return exists(spark, f"{folder}/checkpoint/offsets")


def build_append_writer(
    stream_df: DataFrame, folder: str, partition_by: str
) -> DataStreamWriter:
    """Build a Parquet sink whose commit log guarantees exactly-once output across restarts."""
    return (
        stream_df.writeStream.format("parquet")
        .option("path", folder)
        .partitionBy(partition_by)
    )


def build_update_writer(
    aggregated_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a sink that passes each micro-batch's updated groups and batch ID to `write_batch`.

    `write_batch` must be idempotent.
    """
    return aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch)


def deduplicate_stream(
    stream_df: DataFrame, key: str, within: str | None = None
) -> DataFrame:
    """Deduplicate a stream on a non-null integer key, storing only the keys in state.

    Duplicates are dropped however late they arrive, unless `within` names a watermarked column
    whose value they share. In that case a key is evicted once the watermark passes it.

    Spark's streaming deduplication has no map-side combine, so millions of duplicates of one row
    would all be shuffled to a single task. Deduplicating each Arrow batch first avoids this skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield (
                batch if len(first_indices) == len(batch) else batch.take(first_indices)
            )

    locally_deduplicated_df = stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema
    )
    return locally_deduplicated_df.dropDuplicates([key, within] if within else [key])
