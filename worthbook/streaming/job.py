"""Base classes for streaming jobs, covering startup, checkpoint recovery and output tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from worthbook.sources.keyed_table import KeyedTable
from worthbook.sources.storage import temporary_folder
from worthbook.streaming.settings import stream_defaults

_SOURCE_OPTIONS = {
    # By default, Spark ignores files with a timestamp more than a week older than the newest file.
    "maxFileAge": "36500d",
    # Process a backlog in bounded micro-batches so that an interruption loses little work.
    "maxBytesPerTrigger": str(256 * 2**30),
}


class StreamJob(ABC):
    """A job that reads the ``landing`` folder and writes its table and checkpoint to ``store``.

    Restarting with the same folders resumes from the checkpoint without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, landing: str, store: str) -> None:
        self.spark = spark
        self.landing = landing
        self.store = store
        self.table_folder = f"{store}/table"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Process available files and stop, or poll at an ``interval`` such as ``"1 minute"``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with stream_defaults(self.spark):
            writer = self._writer().option(
                "checkpointLocation", f"{self.store}/progress"
            )
            return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available files and block until the query terminates."""
        self.start().awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the output table."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer, configured with its sink."""

    def _reader(self) -> DataStreamReader:
        return self.spark.readStream.options(**_SOURCE_OPTIONS)

    def _landed(self, schema: StructType) -> DataFrame:
        return self._reader().schema(schema).parquet(self.landing)


class AppendingJob(StreamJob):
    """An append-only job that relies on Spark's file sink for exactly-once writes."""

    schema: StructType

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.table_folder)

    @abstractmethod
    def _stream(self) -> DataFrame:
        """Return the stream of rows to append."""

    def _writer(self) -> DataStreamWriter:
        return (
            self._stream()
            .writeStream.format("parquet")
            .option("path", self.table_folder)
        )


class UpsertingJob(StreamJob):
    """A job that upserts each micro-batch as one table version, so replays are idempotent."""

    table: KeyedTable

    def read(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _stream(self) -> DataFrame:
        """Return the stream whose new and updated rows make up each micro-batch."""

    def _apply(self, version: int, batch: DataFrame) -> None:
        """Apply ``batch`` to the table as ``version``."""
        self.table.change(version, batch)

    def _writer(self) -> DataStreamWriter:
        return (
            self._stream().writeStream.outputMode("update").foreachBatch(self._on_batch)
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Stage the micro-batch as Parquet and apply the staged copy.

        Stateful operators require the batch to be read exactly once, even on replay. Staging also
        moves the work out of the stream's own session, which has no adaptive query execution (AQE)
        to split hot keys.
        """
        with temporary_folder(self.spark, "batch") as folder:
            batch.write.mode("append").parquet(folder)
            self._apply(
                batch_id + 1, self.spark.read.schema(batch.schema).parquet(folder)
            )
