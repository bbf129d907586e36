"""Shared streaming utilities: file sources, starting and resuming queries, and deduplication."""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pannier.frames import Schema
from pannier.operators.merge import KeyedTable
from pannier.session import SHUFFLE_PARTITIONS, is_single_machine, settings
from pannier.sources.files import FileGlob

# A query keeps the settings it was started with. RocksDB stores state on executor disks rather than on the heap,
# and changelog checkpointing writes only state changes to the checkpoint.
_QUERY_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}


@dataclass(frozen=True)
class Inbox:
    """The file source, checkpoint and trigger configuration of one streaming job.

    Attributes:
        files: A glob pattern that matches the input files.
        checkpoint: A shared checkpoint location for the job's progress and state. Reusing it resumes the job.
        files_per_batch: The maximum number of files per micro-batch; the rest are deferred to later batches.
        every: The trigger interval, such as ``"1 minute"``. If unset, the job processes available files and stops.
    """

    files: str
    checkpoint: str
    files_per_batch: int = 10_000
    every: str | None = None

    def read(self, spark: SparkSession, schema: Schema, fmt: str) -> DataFrame:
        """Read the files as a stream."""
        return FileGlob(spark, self.files).read_stream(
            schema, fmt, {"maxFilesPerTrigger": self.files_per_batch}
        )

    def append_to(self, df: DataFrame, table: str) -> StreamingQuery:
        """Start a query that appends the stream to a warehouse table with exactly-once semantics."""
        with _query_settings(df.sparkSession):
            return self._writer(df).toTable(table, format="parquet")

    def merge_into(self, df: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Start a query that upserts a streaming aggregate's updated rows into ``table``. Replays are idempotent."""
        table.declare(df)
        writer = (
            self._writer(df)
            .outputMode("update")
            .foreachBatch(lambda batch_df, _: _merge_batch(batch_df, table))
        )
        with _query_settings(df.sparkSession):
            return writer.start()

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        return (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each value of the integer column ``key``, no matter how late duplicates arrive.

    There is no watermark, so the state retains every key ever seen. Spark's streaming ``dropDuplicates`` shuffles all
    input rows, so a burst of redeliveries would skew one task. Each Arrow batch is therefore deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def _query_settings(spark: SparkSession) -> AbstractContextManager:
    # Each shuffle partition gets its own state store, and Spark's default of 200 is too many for a single machine.
    if is_single_machine(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return settings(
            spark,
            _QUERY_SETTINGS
            | {SHUFFLE_PARTITIONS: spark.sparkContext.defaultParallelism},
        )
    return settings(spark, _QUERY_SETTINGS)


def _merge_batch(batch_df: DataFrame, table: KeyedTable) -> None:
    # Spark disables adaptive execution for stateful queries, but the merge is an ordinary batch job.
    with settings(batch_df.sparkSession, {"spark.sql.adaptive.enabled": True}):
        table.merge_unique(batch_df)
